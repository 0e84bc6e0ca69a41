"""Arithmetic helpers whose edge-case behavior differs from Spark's defaults."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.literals import quoted


def finite_or_null_sql(column: str) -> str:
    """Build a SQL expression that replaces NaN and infinite values in a numeric column with null.

    Returns a string rather than a Column because plans for wide tables use it dozens of times.
    """
    name = quoted(column)
    return f"if(abs(double({name})) < double('inf'), {name}, null)"


def truncated_quotient(total: Column, count: Column) -> Column:
    """Divide integers, truncating toward zero. Return null where ``count`` is 0."""
    return F.call_function("div", total, F.nullif(count, F.lit(0)))


def truncated_mean(value: Column) -> Column:
    """Compute the mean of integers, truncated toward zero: the mean of -3 and -4 is -3."""
    return truncated_quotient(F.sum(value), F.count(value))


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))
