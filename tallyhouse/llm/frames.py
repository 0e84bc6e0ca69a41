"""DataFrame utilities shared by the corpus operators."""

import functools
import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.sources.storage import (
    overwrite_table,
    create_scratch_dir,
    short_lived_scratch,
)
from tallyhouse.sources.tables import create_literal_df

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Ranking hashes rows into roughly this many subgroups, with the target size clamped to the bounds.
_TARGET_SUBGROUP_COUNT = 4096
_SUBGROUP_ROW_BOUNDS = (64, 1_000_000)


def materialize(df: DataFrame, directory: str | None = None) -> DataFrame:
    """Write a DataFrame to shared storage and immediately clean up its shuffle files.

    Spark would otherwise keep the shuffle files of every step of a long job until garbage
    collection.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return overwrite_table(
            df, f"{directory or create_scratch_dir(df.sparkSession)}/rows"
        )
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def stores_only_its_result(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a transformation to materialize its result and delete its intermediate tables."""

    @functools.wraps(step)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        result_dir = create_scratch_dir(df.sparkSession)
        with short_lived_scratch():
            return materialize(step(df, *args, **kwargs), result_dir)

    return wrapper


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Append a struct's fields as columns, evaluating it once and replacing same-named columns."""
    expanded_fields = F.inline(F.array(struct_col))
    return df.drop(*df.select(expanded_fields).columns).select("*", expanded_fields)


def wrap_row(df: DataFrame, **working_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with working columns."""
    aliased_cols = (column.alias(name) for name, column in working_cols.items())
    return df.select(F.struct("*").alias("row"), *aliased_cols)


def unwrap_row(wrapped_df: DataFrame, *result_cols: str) -> DataFrame:
    """Undo ``wrap_row`` and append ``result_cols``, replacing same-named original columns."""
    field_names = wrapped_df.schema["row"].dataType.names
    original_cols = (
        F.col("row")[name].alias(name)
        for name in field_names
        if name.lower() not in result_cols
    )
    return wrapped_df.select(*original_cols, *result_cols)


def document_key() -> Column:
    """Build a document join key that works even if the id is null or shared by different texts."""
    return F.struct("doc_id", F.hash("text").alias("text_hash"))


def rank_in_groups(
    materialized_df: DataFrame,
    group_col: str,
    group_sizes: Mapping[int, int],
    order_by: Sequence[Column],
) -> DataFrame:
    """Add a consecutive, zero-based ``rank`` within each of a bounded number of known-size groups.

    Each group is split by a hash of ``order_by`` into a number of subgroups (``cell``) proportional
    to its size. Subgroups are ranked in parallel and offset by the row count of the preceding
    subgroups, so ranks depend only on the data.
    """
    min_rows, max_rows = _SUBGROUP_ROW_BOUNDS
    rows_per_subgroup = min(
        max(sum(group_sizes.values()) // _TARGET_SUBGROUP_COUNT, min_rows), max_rows
    )
    subgroup_counts = create_literal_df(
        materialized_df.sparkSession,
        [
            (group_id, math.ceil(size / rows_per_subgroup))
            for group_id, size in group_sizes.items()
        ],
        f"{group_col} long, cells long",
    )
    bucketed_df = materialized_df.join(
        F.broadcast(subgroup_counts), group_col
    ).withColumn("cell", F.pmod(F.xxhash64(*order_by), "cells"))
    cumulative_count = F.sum("count").over(
        Window.partitionBy(group_col).orderBy("cell")
    )
    offsets_df = (
        bucketed_df.groupBy(group_col, "cell")
        .count()
        .withColumn("first", cumulative_count - F.col("count"))
    )
    local_rank = F.row_number().over(
        Window.partitionBy(group_col, "cell").orderBy(*order_by)
    )
    return (
        bucketed_df.withColumn("place", local_rank)
        .join(offsets_df, [group_col, "cell"])
        .select(*materialized_df.columns, F.expr("first + place - 1").alias("rank"))
    )
