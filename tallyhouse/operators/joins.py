"""Join and deduplication operators that handle skewed keys."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tallyhouse.sources.tables import create_literal_df

# Row count at which a key is considered hot. No key outside the top 1,000 can exceed 0.1% of rows.
HOT_KEY_ROWS = 100_000
MAX_HOT_KEYS = 1_000

_SAMPLE_FRACTION = 0.001


def _hot_keys(df: DataFrame, keys: Sequence[str]) -> list[Row]:
    """Estimate the hot keys from a sample. Sampling errors affect performance, not correctness."""
    counts_df = df.select(*keys).sample(_SAMPLE_FRACTION, seed=0).groupBy(*keys).count()
    hot_keys_df = counts_df.filter(f"count >= {HOT_KEY_ROWS * _SAMPLE_FRACTION}")
    return hot_keys_df.orderBy(F.desc("count")).drop("count").head(MAX_HOT_KEYS)


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: Literal["left", "inner"] = "left",
    tasks: int | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table that may be too large to broadcast, salting the hot keys.

    Rows with a hot key are salted by input partition, and the lookup row is replicated per salt.
    Adaptive query execution (AQE) is not enough here: it does not split a join with an aggregate,
    and it misses skew from identical rows because they compress so well. The keys of ``df`` are
    scanned twice, so materialize it first if it is expensive to compute.

    Unless the lookup is broadcast, the join runs in at least ``tasks`` tasks. By default Spark
    sizes partitions by compressed bytes, which can put too many narrow rows in one partition.
    """

    def maybe_repartition(side: DataFrame, *columns: str) -> DataFrame:
        # Spark co-partitions the other side, but only if the join requires a shuffle.
        return side if tasks is None else side.repartition(tasks, *columns)

    hot_keys = _hot_keys(df, keys)
    if not hot_keys:
        return df.join(maybe_repartition(lookup_df, *keys), list(keys), how)

    spark = df.sparkSession
    num_salts = 4 * spark.sparkContext.defaultParallelism
    key = F.struct(*keys)
    hot_keys_df = create_literal_df(
        spark, hot_keys, df.select(*keys).schema.toDDL()
    ).select(key.alias("_hot"))

    def add_salt(side: DataFrame, salt_sql: str) -> DataFrame:
        flagged_df = side.join(F.broadcast(hot_keys_df), key == F.col("_hot"), "left")
        return flagged_df.withColumn("_salt", F.expr(salt_sql)).drop("_hot")

    salted_df = add_salt(df, f"if(_hot IS NULL, 0, spark_partition_id() % {num_salts})")
    replicated_df = add_salt(
        lookup_df, f"explode(sequence(0, if(_hot IS NULL, 0, {num_salts - 1})))"
    )
    return salted_df.join(
        maybe_repartition(replicated_df, *keys, "_salt"), [*keys, "_salt"], how
    ).drop("_salt")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the lowest ``order_by`` values.

    Null keys are treated as equal, and nulls sort first. Partial aggregation before the shuffle
    avoids sending all duplicates of a key to a single task.
    """
    value_cols = [name for name in df.columns if name not in keys]
    first_row = F.min_by(F.struct(*value_cols), F.struct(*order_by)).alias("_first")
    return (
        df.groupBy(*keys)
        .agg(first_row)
        .select(*(name if name in keys else f"_first.{name}" for name in df.columns))
    )


def as_of_join(
    events_df: DataFrame,
    anchors_df: DataFrame,
    key: str,
    event_date_col: str,
    anchor_date_col: str,
    side: Literal["before", "after"],
    value: str,
) -> DataFrame:
    """Return each key's nearest event date strictly before or after its single anchor date.

    The result includes the minimum non-null ``value`` on that date. Events are pre-aggregated, so
    the join sees at most one row per key and day.
    """
    daily_df = events_df.groupBy(key, event_date_col).agg(F.min(value).alias(value))
    end_col, start_col = {
        "after": (event_date_col, anchor_date_col),
        "before": (anchor_date_col, event_date_col),
    }[side]
    days_apart = F.datediff(end_col, start_col)
    return (
        daily_df.join(anchors_df.select(key, anchor_date_col), key)
        .filter(days_apart > 0)
        .groupBy(key)
        .agg(
            *(
                F.min_by(name, days_apart).alias(name)
                for name in (event_date_col, value)
            )
        )
    )


def join_children(parents: DataFrame, children: DataFrame, key: str) -> DataFrame:
    """Perform a one-to-many left join from ``parents``, unique by ``key``, to ``children``.

    AQE can split skewed partitions on either side of an inner join, but not on the right side of
    a left join, so this unions an inner join with the unmatched parents.
    """
    unmatched_df = parents.join(children.select(key).distinct(), key, "left_anti")
    return parents.join(children, key).unionByName(
        unmatched_df, allowMissingColumns=True
    )
