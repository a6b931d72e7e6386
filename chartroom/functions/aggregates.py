"""Aggregates with consistent null handling across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when


def total(value: Column | str) -> Column:
    """Sum the values, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))


def weighted_count(value_col: str, weight_col: str) -> Column:
    """Sum ``weight_col`` over the rows where ``value_col`` is not null."""
    return total(when(col(value_col).isNotNull(), col(weight_col)))


def weighted_mean(value_col: str, weight_col: str) -> Column:
    """Return the mean of the non-null values, weighted by ``weight_col``."""
    return try_divide(
        F.sum(col(value_col) * col(weight_col)), weighted_count(value_col, weight_col)
    )
