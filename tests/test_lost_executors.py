"""Tests that results are unchanged when shuffle map outputs are lost and recomputed."""

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.numbering import with_row_number
from tallyhouse.operators.sampling import sample_exact_size, train_test_split_label
from tallyhouse.sources.layout import sort_with_salted_ranges
from tests.support import session_settings

NUM_ROWS = 400_000


def unregister_half_of_map_outputs(jvm_context, shuffle_ids) -> int:
    """Simulate executor loss by unregistering every other map output; return the number removed."""
    tracker = jvm_context.env().mapOutputTracker()
    block_manager_id = jvm_context.env().blockManager().blockManagerId()
    num_removed = 0
    for status in map(tracker.shuffleStatuses().get, shuffle_ids):
        if status.isDefined():
            for map_index in range(0, len(status.get().mapStatuses()), 2):
                status.get().removeMapOutput(map_index, block_manager_id)
                num_removed += 1
    tracker.incrementEpoch()
    return num_removed


def compute_checksums_before_and_after_loss(df):
    """Return sorted row hashes from before and after a simulated loss of map outputs.

    Both runs use the same physical plan, so the second reuses the remaining shuffle output.
    """
    jvm_context = df.sparkSession.sparkContext._jsc.sc()
    hashes_df = df.select(F.xxhash64(*df.columns))
    first_shuffle_id = jvm_context.newShuffleId()
    before = sorted(hashes_df.toArrow()[0].to_pylist())
    assert (
        unregister_half_of_map_outputs(
            jvm_context, range(first_shuffle_id, jvm_context.newShuffleId())
        )
        > 0
    )
    return before, sorted(hashes_df.toArrow()[0].to_pylist())


@pytest.fixture
def skewed(spark):
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        df = spark.range(0, NUM_ROWS, 1, 8).selectExpr(
            "id", "if(id % 2 = 0, 0, id) AS key"
        )
        yield df.repartition(8, "id")


OPERATORS = {
    "sort": lambda df: sort_with_salted_ranges(df, ["key"]),
    "number": lambda df: with_row_number(df, ["key"], "number").repartition("number"),
    "salted join": lambda df: join_lookup(df, df.groupBy("key").count(), ["key"]),
    "sample": lambda df: sample_exact_size(df, ["id"], NUM_ROWS // 2).repartition(
        "key"
    ),
    "split": lambda df: df.withColumn(
        "split", train_test_split_label(["id"])
    ).repartition("split"),
}


@pytest.mark.parametrize("operator", OPERATORS)
def test_results_are_unchanged_after_shuffle_recomputation(skewed, operator):
    before, after = compute_checksums_before_and_after_loss(OPERATORS[operator](skewed))
    assert before == after


def test_map_output_loss_changes_results_of_nondeterministic_plan(skewed):
    nano_time = F.expr("reflect('java.lang.System', 'nanoTime')")
    timestamped_df = skewed.withColumn("stamp", nano_time).repartition("key")
    before, after = compute_checksums_before_and_after_loss(timestamped_df)
    assert 0 < len(set(before) & set(after)) < NUM_ROWS
