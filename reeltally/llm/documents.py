"""Corpus table schemas, document keys, and helpers for joining metrics back to documents."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64
from pyspark.sql.types import LongType, StringType

from reeltally.operators.key_filter import KeyFilter
from reeltally.operators.skew import join_dimension
from reeltally.session import SHUFFLE_CLEANUP_SETTINGS, default_settings
from reeltally.sources.schemas import build_schema
from reeltally.workspace import materialize

TABLES = {
    "documents": build_schema(
        doc_id=LongType(),
        text=StringType(),
        lang=StringType(),
        source=StringType(),
        n_chars=LongType(),
    ),
    "benchmark": build_schema(item_id=LongType(), text=StringType()),
    "labels": build_schema(doc_id=LongType(), quality=LongType(), toxic=LongType()),
}

# Columns produced by `document_key`. They also define the document sort order.
DOCUMENT_KEY_COLUMNS = ("doc", "variant")
_NULL_ID = 2**63 - 1


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table from `<data_dir>/<table>.parquet`."""
    return spark.read.schema(TABLES[table]).parquet(f"{data_dir}/{table}.parquet")


def sanitised_text() -> Column:
    """Return the `text` expression used by all operators: valid UTF-8, with nulls replaced by empty strings."""
    return make_valid_utf8(coalesce(col("text"), lit("")))


def document_key(*extra_columns: Column) -> list[Column]:
    """Return a document's non-null composite key: its id, and a hash of its text and `extra_columns`."""
    doc_id = coalesce(col("doc_id").cast("long"), lit(_NULL_ID))
    return [
        doc_id.alias("doc"),
        xxhash64(coalesce(col("text"), lit("")), *extra_columns).alias("variant"),
    ]


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def join_metrics_struct(
    docs: DataFrame, metrics: DataFrame, *extra_columns: Column
) -> tuple[DataFrame, str]:
    """Left-join `metrics` to `docs` as a single struct column.

    `metrics` must have at most one row per `document_key(*extra_columns)`. Returns the joined DataFrame and the name
    of the struct column, which is null for unmatched documents.
    """
    join_key = unique_column_name(docs, "key")
    struct_column = unique_column_name(docs, "figures")
    value_columns = [
        name for name in metrics.columns if name not in DOCUMENT_KEY_COLUMNS
    ]
    packed = metrics.select(
        struct(*DOCUMENT_KEY_COLUMNS).alias(join_key),
        struct(*value_columns).alias(struct_column),
    )
    return (
        docs.withColumn(join_key, struct(*document_key(*extra_columns)))
        .join(packed, join_key, "left")
        .drop(join_key),
        struct_column,
    )


def attach_metrics(
    docs: DataFrame, metrics: DataFrame, defaults: Mapping[str, Column]
) -> DataFrame:
    """Add the `metrics` columns named in `defaults` to `docs`, filling missing values with those defaults."""
    joined, struct_column = join_metrics_struct(docs, metrics)
    columns = {
        name: coalesce(col(struct_column)[name], default)
        for name, default in defaults.items()
    }
    return joined.withColumns(columns).drop(struct_column)


def exclude_by_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join `docs` against the materialized `keys` on `document_key`.

    As long as `keys` fits in a `KeyFilter`, documents that definitely have no match bypass the shuffle.
    """
    keyed_docs = docs.select(*document_key(), struct("*").alias("row"))
    key_filter = KeyFilter(keys, DOCUMENT_KEY_COLUMNS)
    false_positives = join_dimension(
        key_filter.maybe_present(keyed_docs), keys, DOCUMENT_KEY_COLUMNS, "left_anti"
    )
    return (
        key_filter.surely_absent(keyed_docs)
        .unionByName(false_positives)
        .select("row.*")
    )


def materialize_and_free_shuffle(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to the shared scratch directory and free its shuffle files, which can be as large as the corpus."""
    with default_settings(df.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
        return materialize(df, label, compression="zstd")
