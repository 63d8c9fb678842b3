"""Test every operator and pipeline stage on nulls, duplicates, very long text, column name collisions and empty input."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import col, lit, when

from corpus_pipeline import COLUMNS, STAGES
from reeltally.llm.byte_bpe import decode_documents, encode_documents
from reeltally.llm.cotraining import TrainingConfig, classify_documents
from reeltally.llm.decontamination import flag_contaminated
from reeltally.llm.documents import TABLES, read_table
from reeltally.llm.language_model import score_documents
from reeltally.llm.license_scan import scan_licenses
from reeltally.llm.quality_rules import apply_quality_rules
from reeltally.llm.repeats import remove_duplicate_substrings
from reeltally.llm.secret_scan import scan_secrets
from reeltally.llm.simhash import group_near_duplicates
from reeltally.llm.token_counts import count_tokens
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text
from tests.support import create_df, create_isolated_session

ANNOTATION_STEPS = {
    "leaks": lambda spark, docs_df, data_dir: flag_contaminated(
        docs_df, read_table(spark, data_dir, "benchmark")
    ),
    "encoding": lambda spark, docs_df, data_dir: decode_documents(
        encode_documents(docs_df, with_offsets=True)
    ),
    "quality": lambda spark, docs_df, data_dir: apply_quality_rules(docs_df),
    "licenses": lambda spark, docs_df, data_dir: scan_licenses(docs_df),
    "counts": lambda spark, docs_df, data_dir: count_tokens(docs_df),
    "secrets": lambda spark, docs_df, data_dir: scan_secrets(docs_df),
    "repeats": lambda spark, docs_df, data_dir: remove_duplicate_substrings(docs_df),
}
SCORING_STEPS = {
    "language_model": lambda spark, docs_df, data_dir: score_documents(docs_df),
    "groups": lambda spark, docs_df, data_dir: group_near_duplicates(docs_df),
    "classifier": lambda spark, docs_df, data_dir: classify_documents(
        docs_df, read_table(spark, data_dir, "labels"), plan=TrainingConfig(rounds=1)
    ),
}
STEPS = {**ANNOTATION_STEPS, **SCORING_STEPS, **dict(STAGES)}

ROWS = [
    *((doc_id, text, "en", "site", 1) for doc_id, text in enumerate(EDGE_CASE_TEXTS)),
    (None, None, None, None, None),
    (None, generate_text(1, 30), None, None, None),
    *[(50, generate_text(2, 30), "en", "site", -1)] * 3,
    (50, generate_text(3, 30), "en", "site", 0),
    (-(2**63), generate_text(4, 100_000), "en", "", 2**63 - 1),
]
INTERNAL_COLUMN_NAMES = "doc variant KEY key_ figures computed row node host line segment start size page a.b".split()
OUTPUT_COLUMN_NAMES = (
    "n_words kept n_tokens n_bytes leaks licenses secrets token_ids clean_text".split()
)


@pytest.fixture(scope="module")
def results(spark, tiny_dir):
    def run_step(step, rows):
        session = create_isolated_session(spark, {"spark.sql.shuffle.partitions": "2"})
        docs_df = create_df(session, rows, TABLES["documents"])
        # Deliberately inject invalid UTF-8 into one document.
        corrupted_text = when(
            col("doc_id") == 4, lit(b"caf\xe9 \xff").cast("string")
        ).otherwise(col("text"))
        extra_columns = (
            lit("extra").alias(name)
            for name in INTERNAL_COLUMN_NAMES + OUTPUT_COLUMN_NAMES
        )
        return STEPS[step](
            session,
            docs_df.withColumn("text", corrupted_text).select("*", *extra_columns),
            tiny_dir,
        ).toArrow()

    with ThreadPoolExecutor(6) as pool:
        return {
            (step, bool(rows)): pool.submit(run_step, step, rows)
            for rows in (ROWS, [])
            for step in STEPS
        }


@pytest.mark.parametrize("step", [*ANNOTATION_STEPS, *SCORING_STEPS])
def test_returns_one_result_per_row_and_identical_results_for_duplicates(results, step):
    table = results[step, True].result()
    assert Counter(table["doc_id"].to_pylist()) == Counter(row[0] for row in ROWS)
    assert len(set(table.column_names)) == table.num_columns
    duplicate_id_rows = table.filter(
        [doc_id == 50 for doc_id in table["doc_id"].to_pylist()]
    )
    assert max(Counter(map(str, duplicate_id_rows.to_pylist())).values()) >= 3


@pytest.mark.parametrize("step", ANNOTATION_STEPS)
def test_extra_columns_pass_through(results, step):
    table = results[step, True].result()
    assert {
        value for name in INTERNAL_COLUMN_NAMES for value in table[name].to_pylist()
    } == {"extra"}


@pytest.mark.parametrize("stage, dropped", list(zip(dict(STAGES), [12, 6, 0, 0, 0])))
def test_stage_drops_expected_number_of_rows(results, stage, dropped):
    table = results[stage, True].result()
    assert table.num_rows == len(ROWS) - dropped
    assert stage == STAGES[-1][0] or tuple(table.column_names) == COLUMNS


@pytest.mark.parametrize("step", STEPS)
def test_empty_input_returns_empty_output_with_same_columns(results, step):
    empty_result = results[step, False].result()
    full_result = results[step, True].result()
    assert (
        empty_result.num_rows == 0
        and empty_result.column_names == full_result.column_names
    )
