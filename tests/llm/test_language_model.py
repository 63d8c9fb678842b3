import math
import random
from collections import Counter

import pytest

from reeltally.llm import language_model
from reeltally.llm.language_model import score_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    collect_sorted_by_doc_id,
)


def count_ngrams(texts: list[str | None], order: int) -> Counter:
    """Count all n-grams up to `order`. The empty tuple maps to the total word count."""
    counts = Counter()
    for words in ((text or "").lower().encode().split() for text in texts):
        counts[()] += len(words)
        counts.update(
            tuple(words[start : start + n])
            for n in range(1, order + 1)
            for start in range(len(words) - n + 1)
        )
    return counts


def stupid_backoff(text: str | None, counts: Counter, order: int) -> float:
    def score(ngram: tuple) -> float:
        if not ngram:
            return 1 / max(counts[()], 1)
        return (
            counts[ngram] / counts[ngram[:-1]]
            if counts[ngram]
            else 0.4 * score(ngram[1:])
        )

    words = (text or "").lower().encode().split()
    return sum(
        math.log10(score(tuple(words[max(0, end - order) : end])))
        for end in range(1, len(words) + 1)
    )


def generate_random_texts(seed: int) -> list[str]:
    rng = random.Random(seed)
    return [
        " ".join(rng.choices("The the a b c d e f g".split(), k=rng.randrange(25)))
        for _ in range(40)
    ]


def test_score_matches_hand_computed_value(session):
    corpus_df = create_documents_df(session, ["a b c", "a b d", "b c"])
    (row,) = score_documents(
        create_documents_df(session, ["A b c d z"]), corpus_df
    ).collect()
    a = 2 / 8
    b = 2 / 2
    c = 1 / 2
    d = 0.4**2 * 1 / 8
    z = 0.4**3 * 1 / 8
    assert (row.n_words, row.matched) == (5, [1, 2, 1, 1])
    assert row.log10_score == pytest.approx(math.log10(a * b * c * d * z))
    assert row.perplexity == pytest.approx((a * b * c * d * z) ** (-1 / 5))


def test_leave_one_out_scores_match_reference_across_blocks_and_shards(
    session, monkeypatch
):
    monkeypatch.setattr(language_model, "_BLOCK_BYTES", 200)
    monkeypatch.setattr(language_model, "_WORDS_PER_SHARD", 100)
    texts = [
        *generate_random_texts(1),
        *EDGE_CASE_TEXTS,
        "only here",
        "twice said",
        "twice said",
    ]
    corpus_counts = count_ngrams(texts, 3)
    expected = [
        stupid_backoff(text, corpus_counts - count_ngrams([text], 3), 3)
        for text in texts
    ]
    rows = collect_sorted_by_doc_id(
        score_documents(create_documents_df(session, texts))
    )
    assert [row.log10_score for row in rows] == pytest.approx(expected)
    assert [row.perplexity is None for row in rows] == [
        row.n_words == 0 for row in rows
    ]


@pytest.mark.parametrize(
    "order, corpus",
    [(1, generate_random_texts(2)), (4, generate_random_texts(2)), (2, [])],
)
def test_scores_with_separate_training_corpus_match_reference(session, order, corpus):
    texts = [*generate_random_texts(3), "never seen before"]
    rows = collect_sorted_by_doc_id(
        score_documents(
            create_documents_df(session, texts),
            create_documents_df(session, corpus),
            order,
        )
    )
    expected = [
        stupid_backoff(text, count_ngrams(corpus, order), order) for text in texts
    ]
    assert [row.log10_score for row in rows] == pytest.approx(expected)
