"""End-to-end tests for the reports and pipeline on Parquet tables. The texts and password are synthetic."""

import hashlib
import struct
from functools import partial

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from reeltally.llm import jobs
from reeltally.llm.byte_bpe import decode_documents
from reeltally.llm.documents import TABLES, read_table
from reeltally.session import run_concurrently
from tests.llm.corpus import collect_sorted_by_doc_id, generate_text
from tests.support import create_arrow_table, create_isolated_session

BANNER = "Accept all cookies"
QUESTION = generate_text("question", 20)
ESSAY = generate_text("essay", 4_000)
TEXTS = [
    "Hello world",
    ESSAY,
    f"{BANNER}\n{ESSAY}",
    f"{ESSAY} fin",
    f"{generate_text(4, 30)} {QUESTION} {generate_text(-4, 30)}",
    f"password={'0a' * 12} {generate_text(5, 30)}\nAll rights reserved.",
    *(f"{generate_text(seed, 30)}\n{BANNER}" for seed in range(6, 12)),
    None,
]


def digest(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": [
            (doc_id, text, "en", "site", len(text or ""))
            for doc_id, text in enumerate(TEXTS)
        ],
        "benchmark": [(3, QUESTION)],
        "labels": [(doc_id, 1, 0) for doc_id in range(8)],
    }
    for name, rows in tables.items():
        pq.write_table(create_arrow_table(rows, TABLES[name]), path / f"{name}.parquet")
    return str(path)


def test_each_stage_consumes_previous_stage_output(session, folder):
    rows = collect_sorted_by_doc_id(
        decode_documents(corpus_pipeline.run(session, folder))
    )
    assert {row.doc_id: row.decoded_text for row in rows} == {
        1: ESSAY,
        5: f"[REDACTED] {generate_text(5, 30)}\nAll rights reserved.",
        **{seed: generate_text(seed, 30) for seed in range(6, 12)},
    }
    assert all(row.n_chars == len(row.decoded_text) for row in rows)


def test_encoding_includes_offsets_and_round_trips(session, folder):
    encoded_rows = collect_sorted_by_doc_id(
        corpus_pipeline.encode(
            session, read_table(session, folder, "documents"), folder
        )
    )
    assert [row.round_trip for row in encoded_rows] == [True] * len(TEXTS)
    for first, *_, last in (
        encoded_rows,
        collect_sorted_by_doc_id(jobs.token_round_trip(session, folder)),
    ):
        assert (first.token_starts, first.token_ends) == ([0, 5], [5, 11])
        assert (last.token_starts, last.token_ends) == ([], [])


def test_reports_return_one_row_per_document_with_expected_values(spark, folder):
    spans = "assign:0:33,hex:9:33"
    essay_bytes = len(ESSAY.encode())
    expected = {
        jobs.repeated_passages: (
            3,
            {"n_removed": essay_bytes, "n_spans": 1, "kept_sha256": digest(b" fin")},
        ),
        jobs.quality_scores: (9, {"kept": True, "toxic": False}),
        jobs.language_model_scores: (0, {"n_words": 2, "matched": [2, 0, 0, 0]}),
        jobs.simhash_groups: (12, {"fingerprint": "0" * 16, "component_id": 12}),
        jobs.benchmark_leaks: (4, {"contaminated": True, "n_leaks": 1}),
        jobs.token_round_trip: (
            0,
            {
                "ids_sha256": digest(struct.pack("<2I", 15_496, 995)),
                "decoded_sha256": digest(b"Hello world"),
            },
        ),
        jobs.quality_verdicts: (6, {"n_words": 33, "n_removed_lines": 1, "kept": True}),
        jobs.license_findings: (
            5,
            {"license": "LicenseRef-All-Rights-Reserved", "similarity": 1.0},
        ),
        jobs.token_counts: (0, {"n_bytes": 11, "n_tokens": 2, "over_limit": False}),
        jobs.secret_findings: (
            5,
            {
                "n_assign": 1,
                "n_hex": 1,
                "spans": spans,
                "base_sha256": digest(spans.encode()),
            },
        ),
    }

    def run_report(job):
        return collect_sorted_by_doc_id(
            job(
                create_isolated_session(spark, {"spark.sql.shuffle.partitions": "2"}),
                folder,
            )
        )

    reports = run_concurrently(spark, *(partial(run_report, job) for job in expected))
    for rows, (doc_id, expected_values) in zip(reports, expected.values()):
        assert [row.doc_id for row in rows] == list(range(len(TEXTS)))
        assert {name: rows[doc_id][name] for name in expected_values} == expected_values
