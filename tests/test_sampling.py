"""Tests for sample and split sizes, uniformity, reproducibility and approximation error bounds."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import sampling
from tallyhouse.plans.fraud import jobs as fraud
from tallyhouse.plans.houses.jobs import house_train_test_split
from tallyhouse.plans.loyalty.jobs import unique_customers_approx
from tallyhouse.sources.tables import read_table
from tests.support import assert_same_rows, run_reference_query, collect_rows


def ids(df):
    return sorted(row[0] for row in collect_rows(df))


def assert_uniformly_distributed(sample_ids, population_ids):
    for decile in np.array_split(np.isin(sorted(population_ids), sample_ids), 10):
        fraction = len(decile) / len(population_ids)
        stddev = math.sqrt(len(sample_ids) * fraction * (1 - fraction))
        assert abs(decile.sum() - len(sample_ids) * fraction) <= 5 * stddev


@pytest.mark.parametrize("size", [0, 7, 70_000, 149_999, 150_000, 10**12])
def test_sample_selects_rows_with_lowest_random_values(spark, size):
    df = spark.range(150_000)
    sorted_rows = collect_rows(df.orderBy(sampling.uniform_draw(["id"], 3, "sample")))
    sample_df = sampling.sample_exact_size(df.repartition(3), ["id"], size, seed=3)
    assert ids(sample_df) == sorted(key for (key,) in sorted_rows[:size])


def test_large_sample_has_exact_size_when_random_values_tie(spark, monkeypatch):
    monkeypatch.setattr(sampling, "uniform_draw", lambda *_: F.col("id") % 4 / 4)
    monkeypatch.setattr(sampling, "MAX_MERGED_ROWS", 0)
    assert (
        len(set(ids(sampling.sample_exact_size(spark.range(10_000), ["id"], 3_000))))
        == 3_000
    )


@pytest.mark.parametrize(
    ("zeros", "ones"), [(30, 4), (4, 30), (5, 5), (9, 0), (200_000, 30_000)]
)
def test_balance_classes_keeps_all_minority_class_rows(spark, zeros, ones):
    label_expr = f"if(id < 0, nullif(id, -1), int(id >= {zeros})) AS label"
    df = spark.range(-3, zeros + ones, numPartitions=8).selectExpr("id", label_expr)
    balanced_rows = collect_rows(sampling.balance_classes(df, ["id"], "label"))
    assert len(set(balanced_rows)) == len(balanced_rows)
    assert sorted(label for _, label in balanced_rows) == sorted(
        [0, 1] * min(zeros, ones)
    )


def test_transaction_sample_is_uniform_and_depends_on_seed(spark, small_dir):
    transactions_df = read_table(spark, small_dir, "card_transactions")
    sample_df = fraud.card_random_sample(spark, small_dir)
    sample_ids = ids(sample_df)
    assert len(set(sample_ids)) == 492
    assert_same_rows(
        sample_df,
        transactions_df.select(sample_df.columns).where(
            transactions_df[0].isin(sample_ids)
        ),
    )
    assert_uniformly_distributed(sample_ids, ids(transactions_df))
    assert ids(fraud.card_random_sample(spark, small_dir, seed=1)) != sample_ids


def test_non_fraud_transactions_are_undersampled_uniformly(spark, small_dir):
    transactions_df = read_table(spark, small_dir, "card_transactions")
    balanced_df = fraud.card_balance_classes(spark, small_dir)
    assert ids(balanced_df.where("is_fraud = 1")) == ids(
        transactions_df.where("is_fraud = 1")
    )
    assert_uniformly_distributed(
        ids(balanced_df.where("is_fraud = 0")),
        ids(transactions_df.where("is_fraud = 0")),
    )


def test_split_is_complete_uniform_and_independent_of_partitioning(
    spark, small_dir, tmp_path
):
    houses_df = read_table(spark, small_dir, "houses")
    split_df = house_train_test_split(spark, small_dir)
    assert_same_rows(split_df.drop("split"), houses_df.select("house_id", "sale_price"))
    is_test = [split == "test" for _, _, split in sorted(collect_rows(split_df))]
    for subset in [is_test, *np.array_split(is_test, 10)]:
        assert abs(np.mean(subset) - 0.2) <= 2 / math.sqrt(len(subset))

    houses_df.repartition(7).write.parquet(str(tmp_path / "houses.parquet"))
    assert_same_rows(house_train_test_split(spark, str(tmp_path)), split_df)
    assert (
        house_train_test_split(spark, small_dir, seed=1).exceptAll(split_df).count() > 0
    )


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir", "empty_dir"])
def test_approx_distinct_customer_counts_are_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact_counts = {
        row[:3]: row[3]
        for row in collect_rows(run_reference_query(data_dir, "exact_unique_customers"))
    }
    approx_counts = {
        row[:3]: row[3]
        for row in collect_rows(unique_customers_approx(spark, data_dir))
    }
    assert approx_counts == pytest.approx(exact_counts, rel=0.03)


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_approx_percentiles_are_within_rank_error(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    values_pdf = run_reference_query(data_dir, "card_values").to_pandas().dropna()
    estimates = collect_rows(fraud.card_quartiles_approx(spark, data_dir))
    assert len(estimates) == 4 * len(fraud.PROFILED_COLUMNS)
    for column, percentile, count, estimate in estimates:
        values = values_pdf.value[values_pdf.column_name == column]
        assert count == len(values)
        assert (estimate is None) == (count == 0)
        assert (values < estimate).sum() <= (percentile / 100 + 0.001) * count + 1
        assert (values <= estimate).sum() >= (percentile / 100 - 0.001) * count - 1
