"""Restore CSV files from an archive of lines (`file_name`, `line_no`, `raw_line`)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    explode,
    lit,
    md5,
    regexp_extract,
    spark_partition_id,
    when,
)

from reeltally.functions.positions import row_in_partition

# The header lines of the two exports.
MOVIES_HEADER = "movieId,title,genres"
RATINGS_HEADER = "userId,movieId,rating,timestamp"

# The only line separator in restored files, so a carriage return within a line is treated as data.
LINE_END = "\n"


def filter_data_lines(lines: DataFrame) -> DataFrame:
    """Drop each file's header and any empty or whitespace-only lines."""
    return lines.filter((col("line_no") != 1) & col("raw_line").rlike(r"\S"))


def restore_csv_files(
    lines: DataFrame, output_dir: str, header: str, by_file: bool = False
) -> None:
    """Write the archived records verbatim, as CSV files that all start with `header`.

    Each task writes its own partition, so no file is bottlenecked on a single task. Records never span lines,
    so their order does not matter. With `by_file`, each archived file's parts go to a subdirectory named by a hash,
    because not every file name is valid on every file system.

    Spark's CSV reader treats a line of control characters as blank, so such a line gets an empty second field.
    """
    line = col("raw_line")
    record = when(line.rlike(r"[^\x00-\x20]"), line).otherwise(concat(line, lit(",")))

    # The `explode` prevents Spark from numbering in-memory rows before distributing them across partitions.
    records = filter_data_lines(lines).select(
        md5("file_name").alias("file"), explode(array(record)).alias("record")
    )
    records = records.withColumns(
        {"part": spark_partition_id(), "row": row_in_partition()}
    )
    partition_cols = ["file", "part"] if by_file else []
    first_row = F.min("row").over(Window.partitionBy(*partition_cols)) if by_file else 0
    text = concat_ws(LINE_END, when(col("row") == first_row, header), "record")
    records.select(*partition_cols, text).write.partitionBy(*partition_cols).text(
        output_dir, lineSep=LINE_END
    )


def with_archived_file_name(restored_df: DataFrame, lines: DataFrame) -> DataFrame:
    """Add the original `file_name` from `lines` to rows whose `file_path` is a part file restored with `by_file`."""
    file_names = (
        lines.select("file_name").distinct().withColumn("file", md5("file_name"))
    )
    keyed_df = restored_df.withColumn(
        "file", regexp_extract("file_path", r"/file=(\w+)/part=\d+/[^/]+$", 1)
    )
    return keyed_df.join(file_names, "file").drop("file")
