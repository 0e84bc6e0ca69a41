"""Multi-column imputation, clipping and validation. None of these operations shuffle."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, NumericType, StringType

from tallyhouse.functions.literals import quoted
from tallyhouse.functions.numbers import finite_or_null_sql


def _columns_of_type(df: DataFrame, *types: type[DataType]) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, types)]


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns, in schema order."""
    return _columns_of_type(df, NumericType)


def floating_columns(df: DataFrame) -> list[str]:
    """Return the names of the float and double columns, in schema order."""
    return _columns_of_type(df, DoubleType, FloatType)


def text_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns, in schema order."""
    return _columns_of_type(df, StringType)


def nullify_non_finite(
    df: DataFrame, columns: Iterable[str] | None = None
) -> DataFrame:
    """Replace NaN and infinite values with null in the given columns (all columns by default)."""
    target_cols = set(floating_columns(df)).intersection(
        df.columns if columns is None else columns
    )
    return df.selectExpr(
        *(
            (
                f"{finite_or_null_sql(name)} AS {quoted(name)}"
                if name in target_cols
                else quoted(name)
            )
            for name in df.columns
        )
    )


def all_finite(columns: Iterable[str]) -> Column:
    """Return a non-null boolean column that is true when all the given columns are finite."""
    return F.expr(
        " AND ".join(f"{finite_or_null_sql(name)} IS NOT NULL" for name in columns)
    )


def fill_missing(df: DataFrame, defaults: Mapping[str, float | str]) -> DataFrame:
    """Replace null and non-finite values with a per-column default."""
    return nullify_non_finite(df, defaults).fillna(dict(defaults))


def clip(
    df: DataFrame, bounds: Mapping[str, tuple[float | None, float | None]]
) -> DataFrame:
    """Clip each column to its ``(lower, upper)`` bounds. Either bound may be ``None``.

    Nulls are preserved; ``least`` and ``greatest`` alone would replace them with a bound.
    """

    def clip_column(name: str) -> Column:
        lower, upper = bounds[name]
        value = df[quoted(name)]
        clipped = F.least(F.greatest(value, F.lit(lower)), F.lit(upper))
        return F.when(F.isnotnull(value), clipped)

    return df.withColumns({name: clip_column(name) for name in bounds})
