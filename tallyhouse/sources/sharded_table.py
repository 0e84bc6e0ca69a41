"""Hash-sharded Parquet tables that support efficient lookups by key.

Partitioning directly by a high-cardinality key would create millions of small files. Instead, keys
are hashed into a fixed number of shard partitions and sorted within each file, so a lookup is
pruned to one partition and skips most of it using Parquet statistics.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.sources.layout import sort_with_salted_ranges
from tallyhouse.sources.storage import overwrite_table

# The shard count is part of the partition path, so readers need no separate layout metadata.
_PARTITION_COLUMNS = ("shard_count", "shard")


def _shard_id_expr(key: Column) -> Column:
    return F.pmod(F.hash(key), "shard_count")


def replace_sharded(
    rows: DataFrame,
    path: str,
    key: str,
    shards: int | None = None,
    expand: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Overwrite ``path`` with ``rows`` sharded by a string key, and return the written data.

    ``shards`` defaults to Spark's default parallelism. A shard containing a hot key is split across
    several tasks and files. Pass a transformation that increases the row count as ``expand``, so
    that it runs after the shuffle.
    """
    shard_count = shards or rows.sparkSession.sparkContext.defaultParallelism

    def with_shard_columns(df: DataFrame) -> DataFrame:
        shard_count_df = df.withColumn("shard_count", F.lit(shard_count))
        return shard_count_df.withColumn("shard", _shard_id_expr(F.col(key)))

    sorted_df = sort_with_salted_ranges(with_shard_columns(rows), ["shard", key]).drop(
        *_PARTITION_COLUMNS
    )
    output_df = with_shard_columns(expand(sorted_df) if expand else sorted_df)
    return overwrite_table(
        output_df.sortWithinPartitions(*_PARTITION_COLUMNS, key),
        path,
        _PARTITION_COLUMNS,
    ).drop(*_PARTITION_COLUMNS)


def read_by_key(spark: SparkSession, path: str, key: str, value: str) -> DataFrame:
    """Read the rows where ``key`` equals ``value`` from a table written by ``replace_sharded``."""
    df = spark.read.parquet(path)
    shard_filter = df["shard"] == _shard_id_expr(F.lit(value))
    return df.filter(shard_filter & (df[key] == value)).drop(*_PARTITION_COLUMNS)
