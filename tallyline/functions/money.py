"""Exact monetary arithmetic. Amounts are always decimals and are never converted to floats."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

PRICE = "decimal(10,2)"
AMOUNT = "decimal(18,2)"
WIDE_AMOUNT = "decimal(38,2)"


def null_to_zero(column: Column | str) -> Column:
    """Replace nulls with 0."""
    return coalesce(column, lit(0))


def total(column: Column | str, data_type: str = AMOUNT) -> Column:
    """Sum an amount over a group, returning 0 for empty or all-null input."""
    return null_to_zero(F.sum(column)).cast(data_type)
