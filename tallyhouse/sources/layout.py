"""Partitioning helpers that balance rows across tasks after a read or before a write."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Target row count per sort task: a few hundred megabytes of memory for narrow rows.
ROWS_PER_TASK = 2_500_000


def estimate_partition_count(source_df: DataFrame) -> int:
    """Return a partition count that scales with a stored table's size and uses every core.

    Uses the row count because a row that takes three bytes on disk can take a hundred in a sort.
    """
    parallelism = source_df.sparkSession.sparkContext.defaultParallelism
    return max(
        math.ceil(source_df.count() / ROWS_PER_TASK),
        source_df.rdd.getNumPartitions(),
        parallelism,
    )


def ensure_min_partitions(source_df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` only if there are fewer input splits than the default parallelism."""
    parallelism = source_df.sparkSession.sparkContext.defaultParallelism
    return (
        source_df
        if source_df.rdd.getNumPartitions() >= parallelism
        else source_df.repartition(parallelism, key)
    )


def sort_with_salted_ranges(
    df: DataFrame, sort_columns: Sequence[Column | str], range_count: int | None = None
) -> DataFrame:
    """Sort like ``orderBy``, but salt the sort key so that tied rows can span several partitions.

    The salt is the source partition ID, which is stable across task retries. By default Spark
    sizes range partitions by compressed bytes. Duplicate rows compress to almost nothing, so pass
    ``range_count`` for such data to balance the partitions by row count instead.
    """
    partition_count_args = [] if range_count is None else [range_count]
    return (
        df.withColumn("_source", F.spark_partition_id())
        .repartitionByRange(*partition_count_args, *sort_columns, "_source")
        .sortWithinPartitions(*sort_columns)
        .drop("_source")
    )
