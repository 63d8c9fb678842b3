"""Combine data quality findings across tables."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


def union_table_findings(**findings: DataFrame) -> DataFrame:
    """Union the per-table `findings`, adding each keyword argument's name as the `table_name` column."""
    labelled = (
        df.select(lit(table_name).alias("table_name"), "*")
        for table_name, df in findings.items()
    )
    return reduce(DataFrame.unionByName, labelled)
