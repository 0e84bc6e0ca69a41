"""Consecutive row numbering that avoids moving a whole table or large group to one partition."""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.joins import join_lookup
from tallyhouse.sources.layout import sort_with_salted_ranges
from tallyhouse.sources.storage import checkpoint, materialize
from tallyhouse.sources.tables import create_literal_df

# Maximum group size to sort in a single task with a window function.
MAX_WINDOW_ROWS = 1_000_000

# Number of low bits in ``monotonically_increasing_id`` that hold the row's offset in its partition.
_ROW_OFFSET_BITS = 33


def with_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    range_count: int | None = None,
    keep_order: bool = False,
) -> DataFrame:
    """Add a global 1-based row number in the given order. Tied rows get consecutive numbers.

    Range partitions are sorted and numbered in parallel, then offset by the row count of the
    preceding partitions. Spark samples the range bounds, so the partitions are materialized to
    keep counts and rows consistent under recomputation. ``range_count`` is passed to
    ``sort_with_salted_ranges``. With ``keep_order``, the output is also ordered by row number,
    without a second sort.
    """
    position_cols = {
        "_range": F.spark_partition_id(),
        "_id": F.monotonically_increasing_id(),
    }
    materialize_fn = checkpoint if keep_order else materialize
    sorted_df = materialize_fn(
        sort_with_salted_ranges(df, order_by, range_count).withColumns(position_cols)
    )
    partition_sizes = sorted(sorted_df.groupBy("_range").count().collect())
    start_numbers = itertools.accumulate(
        (size for _, size in partition_sizes), initial=1
    )
    offsets_df = create_literal_df(
        df.sparkSession,
        [
            (pid, start - (pid << _ROW_OFFSET_BITS))
            for (pid, _), start in zip(partition_sizes, start_numbers)
        ],
        "_range int, _shift long",
    )
    joined_df = sorted_df.join(F.broadcast(offsets_df), "_range")
    return joined_df.select(F.expr("_id + _shift").alias(output_col), *df.columns)


def with_group_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
    largest_group: int,
) -> DataFrame:
    """Add a 1-based row number within each group. ``largest_group`` is an upper bound on group size.

    Uses a window function if every group is small enough to sort in one task. Otherwise, numbers
    the rows globally and subtracts each group's starting offset.
    """
    if largest_group <= MAX_WINDOW_ROWS:
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return df.withColumn(output_col, row_number.cast("long"))

    numbered_df = with_row_number(df, [*keys, *order_by], "_number").withColumn(
        "_group", F.struct(*keys)
    )
    group_starts_df = numbered_df.groupBy("_group").agg(
        F.min("_number").alias("_start")
    )
    return join_lookup(numbered_df, group_starts_df, ["_group"]).select(
        *df.columns, F.expr("_number - _start + 1").alias(output_col)
    )
