"""Strict type casting of CSV text fields."""

from pyspark.sql import Column
from pyspark.sql.functions import when
from pyspark.sql.types import DataType, FractionalType, IntegralType

INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
DECIMAL_PATTERN = r"\A[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\z"


def parse_field(text: Column, data_type: DataType) -> Column:
    """Cast `text` to `data_type`, returning null if it is malformed or out of range."""
    if isinstance(data_type, IntegralType):
        return when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))
    if isinstance(data_type, FractionalType):
        return when(text.rlike(DECIMAL_PATTERN), text.try_cast(data_type))
    return text.try_cast(data_type)
