"""Exact quantiles without a global sort or loading a whole column into one task.

Spark's ``percentile`` collects every distinct value of a column in a single task. Instead, each
pass here counts the values in equal-width bins and keeps only the bin containing the target rank.
A pass shuffles only bin counts and narrows the range by a factor of 4096, so a hundred billion
values take about three passes.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.literals import quoted
from tallyhouse.operators.cleaning import clip
from tallyhouse.sources.tables import create_literal_df

BINS_PER_PASS = 4096

# A range with at most this many values gets one bin per distinct value, which ends its search.
MAX_EXACT_RANGE_SIZE = 100_000


class ValueRange(NamedTuple):
    """An inclusive range ``[low, high]`` holding ``size`` values of the column at index ``column``."""

    column: int
    low: float
    high: float
    size: int
    values_below: int = 0


class ColumnSummary(NamedTuple):
    """Summary statistics of a column's finite values. If there are none, only ``size`` is set."""

    size: int = 0
    low: float | None = None
    high: float | None = None
    mean: float | None = None
    deviation: float | None = None

    @property
    def sample_deviation(self) -> float | None:
        """The sample standard deviation (divisor n - 1, whereas ``deviation`` uses n)."""
        return (
            self.deviation * math.sqrt(self.size / (self.size - 1))
            if self.size > 1
            else None
        )


def unpivot_finite_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot numeric columns to ``column`` (the index in ``columns``) and a finite ``value``."""
    columns_sql = ", ".join(f"double({quoted(name)})" for name in columns)
    unpivoted_df = df.selectExpr(
        f"posexplode(CAST(array({columns_sql}) AS array<double>)) (column, value)"
    )
    return unpivoted_df.filter("abs(value) < double('inf')")


def summarize(df: DataFrame, columns: Sequence[str]) -> dict[str, ColumnSummary]:
    """Compute each column's count, min, max, mean and population stddev in one pass."""
    stats_df = (
        unpivot_finite_values(df, columns)
        .groupBy("column")
        .agg(
            F.count("value"),
            F.min("value"),
            F.max("value"),
            F.avg("value"),
            F.stddev_pop("value"),
        )
    )
    summaries = dict.fromkeys(columns, ColumnSummary())
    for col_idx, count, low, high, mean, stddev in stats_df.collect():
        # Rounding errors in the partial sums must not give a constant column a nonzero variance.
        moments = (low, 0.0) if low == high else (mean, stddev)
        summaries[columns[col_idx]] = ColumnSummary(count, low, high, *moments)
    return summaries


def _split_ranges_into_bins(
    values_df: DataFrame, ranges: Sequence[ValueRange], max_exact_size: int
) -> DataFrame:
    """Split each range into bins and return each bin's min, max, size and count of lower values."""
    ranges_df = create_literal_df(
        values_df.sparkSession,
        [
            # Scale by 0.5 when the width of the range would otherwise overflow a double.
            (
                search_id,
                *value_range,
                0.5 if math.isinf(value_range.high - value_range.low) else 1.0,
            )
            for search_id, value_range in enumerate(ranges)
        ],
        "search int, column int, low double, high double, size long, below long, scale double",
    )
    bin_expr = F.expr(f"""if(size <= {max_exact_size}, value, floor(
            (value * scale - low * scale) / (high * scale - low * scale) * {BINS_PER_PASS}
        )) AS bin""")
    bins_df = (
        values_df.join(ranges_df, "column")
        .filter("value BETWEEN low AND high")
        .groupBy("search", "below", bin_expr)
        .agg(
            F.expr("min(value) AS low"),
            F.expr("max(value) AS high"),
            F.expr("count(*) AS size"),
        )
    )
    cumulative_count = F.sum("size").over(Window.partitionBy("search").orderBy("bin"))
    return bins_df.withColumn(
        "below", bins_df["below"] + cumulative_count - bins_df["size"]
    )


def find_values_at_ranks(
    values_df: DataFrame,
    ranks_by_range: Mapping[ValueRange, Iterable[int]],
    max_exact_size: int = MAX_EXACT_RANGE_SIZE,
) -> dict[tuple[int, int], ValueRange]:
    """Find the values at the given zero-based ranks in the output of ``unpivot_finite_values``.

    ``ranks_by_range`` maps each column's full range to its target ranks. The result maps
    ``(column, rank)`` to the range of tied values that contains the rank.
    """
    resolved = {}
    while True:
        for value_range, ranks in ranks_by_range.items():
            if value_range.low == value_range.high:
                resolved.update(
                    {(value_range.column, rank): value_range for rank in ranks}
                )
        pending = [
            value_range
            for value_range in ranks_by_range
            if value_range.low < value_range.high
        ]
        if not pending:
            return resolved

        target_ranks_df = create_literal_df(
            values_df.sparkSession,
            [
                (search_id, rank)
                for search_id, value_range in enumerate(pending)
                for rank in ranks_by_range[value_range]
            ],
            "search int, rank long",
        )
        matched_bins_df = (
            _split_ranges_into_bins(values_df, pending, max_exact_size)
            .join(target_ranks_df, "search")
            .filter("rank >= below AND rank < below + size")
            .select("search", "rank", "low", "high", "size", "below")
        )
        ranks_by_range = defaultdict(set)
        for search_id, rank, *bin_stats in matched_bins_df.collect():
            ranks_by_range[ValueRange(pending[search_id].column, *bin_stats)].add(rank)


def exact_quantiles(
    df: DataFrame,
    summaries: Mapping[str, ColumnSummary],
    probabilities: Sequence[float],
    max_exact_size: int = MAX_EXACT_RANGE_SIZE,
) -> dict[str, list[float | None]]:
    """Compute the quantiles of each summarized column's finite values (``None`` if it has none).

    The p-quantile of n sorted values lies at position p * (n - 1), interpolated linearly.
    """
    positions = {
        name: [p * (summary.size - 1) for p in probabilities]
        for name, summary in summaries.items()
    }
    ranks_by_range = {
        ValueRange(col_idx, summary.low, summary.high, summary.size): {
            round_fn(position)
            for position in positions[name]
            for round_fn in (math.floor, math.ceil)
        }
        for col_idx, (name, summary) in enumerate(summaries.items())
        if summary.size
    }
    resolved = find_values_at_ranks(
        unpivot_finite_values(df, list(summaries)), ranks_by_range, max_exact_size
    )

    def interpolate(col_idx: int, position: float) -> float:
        lower = resolved[col_idx, math.floor(position)].low
        upper = resolved[col_idx, math.ceil(position)].low
        return lower + (upper - lower) * (position % 1)

    return {
        name: [
            interpolate(col_idx, position) if summary.size else None
            for position in positions[name]
        ]
        for col_idx, (name, summary) in enumerate(summaries.items())
    }


def winsorize(
    df: DataFrame, column: str, upper: float, lower: float | None = None
) -> DataFrame:
    """Clip a column at its exact ``upper`` quantile and, if given, its ``lower`` quantile."""
    probabilities = [upper] if lower is None else [lower, upper]
    bounds = exact_quantiles(df, summarize(df, [column]), probabilities)[column]
    return clip(df, {column: (None if lower is None else bounds[0], bounds[-1])})
