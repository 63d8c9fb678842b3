import random
import re

import numpy as np

from reeltally.llm import decontamination
from reeltally.llm.decontamination import (
    MatchConfig,
    PassageIndex,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from reeltally.llm.documents import TABLES
from tests.llm.corpus import (
    create_documents_df,
    collect_sorted_by_doc_id,
    generate_text,
)
from tests.support import create_df, collect_sorted_rows


def create_benchmark_df(session, texts):
    return create_df(session, enumerate(texts), TABLES["benchmark"])


def min_substring_edit_distance(passage: str, text: str) -> int:
    """Return the minimum edit distance from `passage` to any substring of `text`, computing the full DP matrix."""
    row = [0] * (len(text) + 1)
    for passage_char in passage:
        prev_row, row = row, [row[0] + 1]
        for i, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[i] + (passage_char != text_char),
                    prev_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    """Corrupt `text` with random insertions, deletions and substitutions."""
    edit_ops = rng.choice([[(0, 1)], [(1, 0)], [(0, 1), (1, 0), (1, 1)]])
    for _ in range(num_edits):
        pos, (num_deleted, num_inserted) = rng.randrange(len(text)), rng.choice(
            edit_ops
        )
        text = text[:pos] + rng.choice("abc") * num_inserted + text[pos + num_deleted :]
    return text


def test_qgram_filter_matches_brute_force_alignment(session):
    rng = random.Random(1)
    config = MatchConfig(passage_chars=70, min_chars=20, error_rate=0.1, q=5)

    def generate_string(max_length: int, min_length: int = 0) -> str:
        return "".join(rng.choices("abc", k=rng.randint(min_length, max_length)))

    items = [*(generate_string(70, 20) for _ in range(6)), "ab" * 35]
    texts = [
        generate_string(30)
        + apply_random_edits(rng.choice(items), rng.randrange(10), rng)
        + generate_string(3)
        for _ in range(150)
    ]
    distances = [
        (doc_id, item_id, min_substring_edit_distance(items[item_id], texts[doc_id]))
        for doc_id in range(150)
        for item_id in range(len(items))
    ]
    expected = [
        (doc_id, item_id, edits)
        for doc_id, item_id, edits in distances
        if edits <= len(items[item_id]) // 10
    ]
    leaks_df = find_leaks(
        create_documents_df(session, texts),
        create_benchmark_df(session, items),
        config,
        block_chars=150,
    )
    assert 50 < len(expected) < 140
    assert collect_sorted_rows(leaks_df.select("doc", "item_id", "edits")) == expected


def test_leak_detection_ignores_formatting_and_reports_original_offsets(session):
    short_item = generate_text("short", 12)
    long_item = generate_text("long", 120)
    reformatted_item = short_item.upper().replace(" ", " ,\n ")
    texts = [
        f"🎬 {generate_text(1, 40)} -- {reformatted_item}! {generate_text(2, 9)}",
        f"{generate_text(3, 20)} {long_item[300:500]} {generate_text(4, 20)}",
        f"{generate_text(5, 20)} {long_item[300:380]} {generate_text(6, 20)} yes",
        f"{generate_text(7, 20)} {long_item[300:345]} {generate_text(8, 20)} yes",
        short_item[: len(short_item) // 2],
        short_item[len(short_item) // 2 :],
        None,
    ]
    docs_df = create_documents_df(session, texts).coalesce(1)
    benchmark_df = create_benchmark_df(
        session, [short_item, long_item, None, "", "yes"]
    )
    rows = collect_sorted_by_doc_id(
        flag_contaminated(
            docs_df.sortWithinPartitions("doc_id"), benchmark_df.union(benchmark_df)
        )
    )
    assert [[leak.item_id for leak in row.leaks] for row in rows] == [
        [0],
        [1],
        [1],
        [],
        [],
        [],
        [],
    ]
    assert [row.contaminated for row in rows] == [
        True,
        True,
        True,
        False,
        False,
        False,
        False,
    ]
    (leak,) = rows[0].leaks
    assert (leak.edits, texts[0][leak.start : leak.end]) == (0, reformatted_item)
    assert (
        collect_sorted_rows(drop_contaminated(docs_df, benchmark_df))
        == collect_sorted_rows(docs_df)[3:]
    )


def test_detects_excerpts_at_any_item_offset(session):
    item = generate_text("long", 60).replace(" ", "x")
    excerpts = [
        item[start : start + size]
        for size in (64, 80, 128, 150)
        for start in range(len(item) - size + 1)
    ]
    texts = [
        f"{generate_text(seed, 9)} {excerpt} {generate_text(-seed, 9)}"
        for seed, excerpt in enumerate(excerpts)
    ]
    rows = collect_sorted_by_doc_id(
        flag_contaminated(
            create_documents_df(session, texts), create_benchmark_df(session, [item])
        )
    )
    assert [[leak.edits for leak in row.leaks] for row in rows] == [[0]] * len(texts)
    assert all(
        excerpt in row.text[row.leaks[0].start : row.leaks[0].end]
        for row, excerpt in zip(rows, excerpts)
    )


def test_edited_excerpts_match_brute_force_alignment_at_every_offset(session):
    rng = random.Random(2)
    config = MatchConfig(passage_chars=30, min_chars=20, q=6)
    items = [
        *("".join(rng.choices("abc", k=size)) for size in (31, 45, 60)),
        "abc" * 12,
    ]
    texts = [
        apply_random_edits(
            rng.choice(items)[rng.randrange(15) :][:36], rng.randrange(8), rng
        )
        for _ in range(80)
    ]
    distances = [
        (
            doc_id,
            item_id,
            min(
                min_substring_edit_distance(item[start : start + 30], text)
                for start in range(len(item) - 29)
            ),
        )
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
    ]
    expected = [distance for distance in distances if distance[2] <= 3]
    leaks_df = find_leaks(
        create_documents_df(session, texts), create_benchmark_df(session, items), config
    )
    assert 20 < len(expected) < 70
    assert collect_sorted_rows(leaks_df.select("doc", "item_id", "edits")) == expected


def test_empty_benchmark_flags_no_documents(session):
    flagged_df = flag_contaminated(
        create_documents_df(session, [generate_text(1, 50)]),
        create_benchmark_df(session, []),
    )
    assert collect_sorted_rows(flagged_df.select("contaminated")) == [(False,)]


def test_search_finds_all_matches_when_text_and_hits_are_chunked(monkeypatch):
    item = re.sub(r"\W", "", generate_text("item", 10))
    index = PassageIndex([(7, item)], MatchConfig())
    text = (
        "\0" * index.margin
        + "".join(generate_text(seed, 30) + item for seed in range(20))
        + "\0" * index.margin
    )
    monkeypatch.setattr(decontamination, "_HITS_PER_SORT", 7)
    monkeypatch.setattr(decontamination, "_CHARS_PER_SEARCH", 333)
    matches = np.concatenate(list(index.search(np.array([*map(ord, text)], np.uint32))))
    assert set(matches[matches[:, 1] == 0][:, 2]) == {
        match.start() for match in re.finditer(item, text)
    }
