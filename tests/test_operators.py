"""Tests for the shared operators, including code paths used only for large inputs."""

import math
import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import cleaning, encoding, numbering, profiling, quantiles
from tallyhouse.operators.enrichment import enrich
from tallyhouse.operators.joins import first_per_key, join_children, join_lookup
from tallyhouse.operators.scaling import Scaler
from tallyhouse.sources.storage import overwrite_table
from tallyhouse.sources.tables import create_literal_df
from tests.support import (
    assert_same_rows,
    physical_plan,
    collect_rows,
    session_settings,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def numbers(spark, *values, name="x"):
    return create_literal_df(spark, [(value,) for value in values], f"`{name}` double")


def test_clip_preserves_nulls(spark):
    clipped_df = cleaning.clip(numbers(spark, None, 1, 3, 9), {"x": (2, 5)})
    assert collect_rows(clipped_df) == [(None,), (2,), (3,), (5,)]


def test_winsorize_interpolates_bounds(spark):
    df = numbers(spark, 1, 2, 3, 10, None)
    assert_same_rows(
        quantiles.winsorize(df, "x", upper=0.9, lower=0.1),
        [(1.3,), (2.0,), (3.0,), (7.9,), (None,)],
    )


@pytest.mark.parametrize("settle_size", [1, 50, quantiles.MAX_EXACT_RANGE_SIZE])
def test_exact_quantiles_match_numpy(spark, settle_size):
    rng = np.random.default_rng(0)
    columns = {
        "bell": rng.normal(size=3001),
        "hot value": np.where(rng.random(3001) < 0.4, 0.25, rng.random(3001)),
        "huge.tails": np.append(rng.normal(size=2999), [-1.7e308, 1.7e308]),
        "many scales": 10 ** rng.uniform(-12, 12, 3001),
        "neighbours": 1 + rng.integers(0, 3, 3001) * np.finfo(float).eps,
        "zeros": rng.choice([-0.0, 0.0, 5e-324], 3001),
    }
    schema = ", ".join(f"`{name}` double" for name in columns)
    df = create_literal_df(spark, zip(*columns.values()), schema).repartition(5)
    probabilities = [0.001, 0.25, 0.5, 0.9001, 0.999]
    summaries = quantiles.summarize(df, list(columns))
    actual = quantiles.exact_quantiles(df, summaries, probabilities, settle_size)
    for name, values in columns.items():
        assert actual[name] == pytest.approx(
            np.quantile(values, probabilities), rel=1e-13, abs=0
        )


def test_histogram_last_bin_includes_upper_bound(spark):
    histogram_df = profiling.compute_histograms(
        numbers(spark, *range(11), math.nan, name="C10-C12"), ["C10-C12"]
    )
    assert [count for *_, count in sorted(collect_rows(histogram_df))] == [1] * 9 + [2]


def test_type_inference_uses_all_values(spark):
    data = [("-1", "1", "1", None)] * 500 + [("", "2e3", "None", "")]
    raw_df = create_literal_df(
        spark, data, "whole string, real string, mixed string, blank string"
    )
    typed_df = profiling.with_inferred_types(raw_df)
    assert_same_rows(
        typed_df.distinct(), [(-1, 1.0, "1", None), (None, 2000.0, "None", "")]
    )


def test_with_row_number_distributes_ties_and_leaves_no_gaps(spark):
    df = spark.range(0, 9000, 1, 12).selectExpr(
        "if(id % 10 < 9, 5, nullif(id, 9)) AS value"
    )
    numbered_df = numbering.with_row_number(df, [F.desc("value")], "n", range_count=8)
    assert len(numbered_df.inputFiles()) > 5
    sorted_rows = collect_rows(df.orderBy(F.desc("value")))
    assert sorted(collect_rows(numbered_df)) == [
        (n, value) for n, (value,) in enumerate(sorted_rows, 1)
    ]


def test_with_row_number_preserves_order_without_extra_sort(spark):
    with session_settings(spark, NO_COALESCE_CONF):
        numbered_df = numbering.with_row_number(
            spark.range(9000), [F.desc("id")], "n", keep_order=True
        )
        assert numbered_df.rdd.getNumPartitions() > 5
    assert collect_rows(numbered_df) == [(n, 9000 - n) for n in range(1, 9001)]
    assert "Sort" not in physical_plan(numbered_df)


def test_group_row_number_range_strategy_matches_window_strategy(spark):
    df = spark.range(3000).selectExpr(
        "nullif(if(id % 3 = 0, 0, id % 7), 1) AS key", "id"
    )
    with session_settings(spark, NO_COALESCE_CONF):
        window_df, range_df = (
            numbering.with_group_row_number(
                df, ["key"], [F.desc("id")], "n", largest_group=size
            )
            for size in (3000, 10**9)
        )
    assert_same_rows(range_df, window_df)


def test_first_per_key_treats_null_keys_as_equal_and_is_idempotent(spark):
    data = [(None, 2, "b"), (None, 1, None), ("k", 3, "c"), ("k", 3, "c")]
    deduped_df = first_per_key(
        create_literal_df(spark, data, "key string, n int, v string"), ["key"], ["n"]
    )
    assert_same_rows(deduped_df, [(None, 1, None), ("k", 3, "c")])
    assert_same_rows(first_per_key(deduped_df, ["key"], ["n"]), deduped_df)


def test_join_children_matches_left_join(spark):
    parent_df = create_literal_df(
        spark, [(1, "a"), (2, "b"), (None, "c")], "key int, parent string"
    )
    child_df = create_literal_df(
        spark, [(1, 7), (1, 7), (3, 8), (None, 9)], "key int, child int"
    )
    assert_same_rows(
        join_children(parent_df, child_df, "key"),
        parent_df.join(child_df, "key", "left"),
    )


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("key", ["key", "struct(key) AS key"])
def test_join_lookup_salts_hot_keys_and_matches_plain_join(spark, how, key):
    skewed_key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    df = spark.range(0, 600_000, 1, 16).selectExpr(skewed_key_expr).selectExpr(key)
    lookup_df = (
        spark.range(500).selectExpr("nullif(id, 0) AS key", "id").selectExpr(key, "id")
    )
    with session_settings(
        spark, NO_COALESCE_CONF | {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        joined_df = join_lookup(df, lookup_df, ["key"], how)
        partition_counts_df = joined_df.groupBy(F.spark_partition_id()).agg(
            F.count_if(joined_df["id"] == 7)
        )
        assert (
            max(hot_key_count for _, hot_key_count in partition_counts_df.collect())
            <= 200_000 / 3
        )
    expected_df = df.join(lookup_df, "key", how)
    assert_same_rows(joined_df.groupBy("id").count(), expected_df.groupBy("id").count())


def test_enrich_calls_lookup_once_per_key_and_returns_nulls_on_failure(spark, tmp_path):
    def fake_lookup(key):
        with open(Path(tmp_path, key), "a") as call_log:
            call_log.write("x")
        return {
            "good": ("yes", 1),
            "wrong type": ("yes", "one"),
            "too short": ("yes",),
        }[key]

    keys = ["good", "good", "wrong type", "too short", "unknown", "unknown", None]
    df = create_literal_df(spark, zip(keys), "key string").repartition(4)
    enriched_df = enrich(df, "key", fake_lookup, "answer string, number int")
    expected = [(key, "yes", 1) if key == "good" else (key, None, None) for key in keys]
    assert_same_rows(enriched_df, expected)
    assert enriched_df.count() == len(keys)
    assert [call_log.read_text() for call_log in tmp_path.iterdir()] == ["x"] * 4


def test_saved_scaler_scales_new_data(spark, tmp_path):
    schema = "x int, constant double"
    fitted_scaler = Scaler.learn(
        create_literal_df(spark, [(1, 0.1), (2, 0.1), (3, 0.1)], schema),
        ["x", "constant"],
    )
    loaded_scaler = Scaler.from_table(
        overwrite_table(fitted_scaler.to_table(spark), str(tmp_path / "scaler"))
    )
    assert list(loaded_scaler.moments.items()) == list(fitted_scaler.moments.items())
    scaled_df = loaded_scaler.apply(
        create_literal_df(spark, [(3, 9.0), (None, None)], schema)
    )
    assert_same_rows(scaled_df, [(math.sqrt(1.5), 0.0), (None, None)])


def test_encode_ordinals_maps_unknown_and_null_to_minus_one(spark):
    df = create_literal_df(spark, [("low",), ("Low",), (None,)], "grade string")
    assert collect_rows(encoding.encode_ordinals(df, {"grade": {"low": 0}})) == [
        (0,),
        (-1,),
        (-1,),
    ]


@pytest.mark.parametrize("level_count", [3, encoding.MAX_INLINE_LEVELS + 50])
def test_saved_vocabulary_encodes_new_data(spark, tmp_path, level_count):
    levels = ["", *(f"{i:04d}é" for i in range(1, level_count))]
    data = [
        (level, None, "only") for level in random.Random(0).sample(levels, level_count)
    ]
    schema = "many string, empty string, single string"
    fitted_vocab = encoding.Vocabulary.learn(
        create_literal_df(spark, data, schema), ["single", "empty", "many"]
    )
    loaded_vocab = encoding.Vocabulary.from_table(
        overwrite_table(fitted_vocab.table, str(tmp_path / "v"))
    )
    assert loaded_vocab.width == fitted_vocab.width == level_count + 1

    new_rows = [
        (levels[-1], None, "only"),
        ("", "new", None),
        ("unseen", None, "unseen"),
    ]
    expected_indices = [[0, level_count], [1], []]
    encoded_df = loaded_vocab.with_hot_slots(create_literal_df(spark, new_rows, schema))
    assert_same_rows(
        encoded_df,
        [(*row, indices) for row, indices in zip(new_rows, expected_indices)],
    )
    flags = (
        loaded_vocab.with_flags(create_literal_df(spark, new_rows[:1], schema))
        .first()
        .flags
    )
    assert flags == [1] + [0] * (level_count - 1) + [1]
    with_size_df = create_literal_df(spark, new_rows[:1], schema).withColumn(
        "size", F.lit(1 / 3)
    )
    assert list(loaded_vocab.with_vector(with_size_df, ["size"]).first().features) == [
        *flags,
        1 / 3,
    ]
