import random
import re

from reeltally.llm.documents import TABLES
from reeltally.llm.quality_rules import QualityThresholds, apply_quality_rules
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    collect_sorted_by_doc_id,
    generate_text,
)
from tests.support import get_final_plan, create_df

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def compute_reference_metrics(text: str) -> tuple:
    words = WORD_PATTERN.findall(text)
    lines = text.split("\n")
    ngrams = [words[start : start + 5] for start in range(len(words) - 4)]
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngrams.count(ngram) > 1
        for offset in range(5)
    }
    num_duplicate_lines = sum(
        bool(WORD_PATTERN.search(line)) and line in lines[:i]
        for i, line in enumerate(lines)
    )
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        num_duplicate_lines,
        len(repeated_positions),
        failed,
    )


def create_pages_df(session, *pages):
    return create_df(
        session,
        [(doc_id, text, "en", host, 0) for doc_id, host, text in pages],
        TABLES["documents"],
    )


def test_metrics_match_reference(session):
    rng, fragments = random.Random(1), [
        "a ",
        "a ",
        "é# ",
        "b\n",
        "\n",
        " \r\n",
        "<\xa0>\t",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(50))) for _ in range(200)),
    ]
    columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    rows = collect_sorted_by_doc_id(
        apply_quality_rules(create_documents_df(session, texts))
    )
    assert [tuple(row[name] for name in columns) for row in rows] == [
        compute_reference_metrics(text or "") for text in texts
    ]
    assert not any(row.kept for row in rows if row.base_failed)


def test_word_count_and_repetition_thresholds_are_inclusive(session):
    repeat_template = "one two three four five {} one two three four five"
    texts = [
        generate_text(0, 9),
        generate_text(1, 10),
        repeat_template.format(generate_text(2, 39)),
        repeat_template.format(generate_text(3, 40)),
    ]
    assert [
        row.kept
        for row in collect_sorted_by_doc_id(
            apply_quality_rules(create_documents_df(session, texts))
        )
    ] == [False, True, False, True]


def test_removes_boilerplate_lines_per_host(session):
    bodies = [generate_text(seed, 12) for seed in range(9)]
    menu = generate_text("menu", 40)
    docs_df = create_pages_df(
        session,
        (0, None, f"Page 1 of 7\n{bodies[0]}\n\nPage 1 of 7"),
        (1, None, f"{bodies[1]}\n PAGE\t22  of 70\r"),
        (2, None, "Page 3 of 7\nonly eight words are left of this one"),
        (3, "b", f"Page 1 of 7\n{bodies[3]}\nPage 2 of 7\nPage 3 of 7"),
        *[(4, "b", f"Page 1 of 7\n{bodies[4]}")] * 2,
        *((doc_id, "c", f"{menu}\n{bodies[doc_id]}") for doc_id in (5, 6, 7)),
    )
    rows = collect_sorted_by_doc_id(
        apply_quality_rules(docs_df, QualityThresholds(max_line_documents=2))
    )
    assert [row.clean_text for row in rows[:2]] == [f"{bodies[0]}\n", bodies[1]]
    assert all(row.clean_text == row.text for row in rows[3:6])
    assert [
        (row.n_removed_lines, row.n_removed_words, row.depleted, row.kept)
        for row in rows
    ] == [
        (2, 8, False, True),
        (1, 4, False, True),
        (1, 4, True, False),
        *[(0, 0, False, True)] * 3,
        *[(1, 40, True, False)] * 3,
    ]


def test_boilerplate_threshold_scales_with_host_document_count(session):
    pages = [
        (
            doc_id,
            "a",
            f"{generate_text(doc_id, 12)}\n{'Rare' if doc_id < 4 else 'Common'}",
        )
        for doc_id in range(40)
    ]
    result_df = apply_quality_rules(
        create_pages_df(session, *pages),
        QualityThresholds(max_line_documents=2, max_line_share=0.1),
    )
    assert [row.n_removed_lines for row in collect_sorted_by_doc_id(result_df)] == [
        0
    ] * 4 + [1] * 36


def test_quality_filter_evaluates_metrics_udf_once(session):
    filtered_df = (
        apply_quality_rules(create_documents_df(session, [generate_text(0, 20)]))
        .filter("kept")
        .select("doc_id", "n_words")
    )
    assert get_final_plan(filtered_df).count("ArrowEvalPython") == 1
