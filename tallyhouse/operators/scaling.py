"""Z-score standardization using the population stddev (MLlib's scaler uses the sample stddev)."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.literals import double_sql, quoted
from tallyhouse.operators.quantiles import summarize
from tallyhouse.sources.tables import create_literal_df


@dataclass(frozen=True)
class Scaler:
    """A standard scaler that stores the ``(mean, stddev)`` of each scaled column."""

    moments: Mapping[str, tuple[float, float]]

    @classmethod
    def learn(cls, df: DataFrame, columns: Sequence[str]) -> Self:
        """Fit a scaler on each column's finite values in a single pass."""
        summaries = summarize(df, columns).items()
        return cls(
            {
                name: (stats.mean or 0.0, stats.deviation or 0.0)
                for name, stats in summaries
            }
        )

    @classmethod
    def from_table(cls, params_df: DataFrame) -> Self:
        """Load a scaler from the output of ``to_table``."""
        return cls(
            {
                name: (mean, stddev)
                for _, name, mean, stddev in sorted(params_df.collect())
            }
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the fitted parameters, one row per column, to be saved and applied to new data."""
        return create_literal_df(
            spark,
            [
                (position, name, *self.moments[name])
                for position, name in enumerate(self.moments, 1)
            ],
            "column_position int, column_name string, mean double, deviation double",
        )

    def _z_score_sql(self, name: str) -> str:
        mean, stddev = self.moments[name]
        if not stddev:
            return f"if({quoted(name)} IS NULL, null, 0D)"
        return f"({quoted(name)} - {double_sql(mean)}) / {double_sql(stddev)}"

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace the fitted columns with z-scores. Nulls stay null; constant columns become 0."""
        return df.withColumns(
            {name: F.expr(self._z_score_sql(name)) for name in self.moments}
        )

    def z_scores(self) -> Column:
        """Return the z-scores of all fitted columns as one feature array for model input."""
        return F.expr(f"array({', '.join(map(self._z_score_sql, self.moments))})")
