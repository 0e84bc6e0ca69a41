"""Tests for the physical plan properties that determine whether jobs scale to large inputs."""

import datetime
import re

import pytest

from tallyhouse.catalog import get_all_jobs
from tallyhouse.operators import joins
from tallyhouse.plans.rentals import listings, locations
from tallyhouse.sources import layout
from tallyhouse.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    run_reference_query,
    physical_plan,
    session_settings,
    write_tables,
)

JOBS = get_all_jobs()


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("race_poles_by_circuit", "EqualTo(grid,1)"),
        ("promo_points", "LessThanOrEqual(order_date,2021-01-30)"),
        ("best_seller", "EqualTo(list_name,menu)"),
    ],
)
def test_filters_are_pushed_down(spark, tiny_dir, name, pushed):
    assert pushed in physical_plan(JOBS[name](spark, tiny_dir))


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("race_wins_by_season", "season:int,driver:string,podium:int"),
        ("runner_delivery_rate", "runner_id:bigint,cancellation:string"),
        ("net_income", "order_id:bigint,pizza_id:int"),
        ("fraud_confusion_matrix", "v14:double,is_fraud:int"),
    ],
)
def test_unused_columns_are_pruned(spark, tiny_dir, name, columns):
    assert f"ReadSchema: struct<{columns}>" in physical_plan(
        JOBS[name](spark, tiny_dir)
    )


@pytest.mark.parametrize(
    "name",
    [
        "customer_spend_ranked",
        "membership_flag",
        "member_ranking",
        "import_origins",
        "house_one_hot",
    ],
)
def test_row_numbering_avoids_single_partition(spark, tiny_dir, name):
    assert "SinglePartition" not in physical_plan(JOBS[name](spark, tiny_dir))


@pytest.mark.parametrize(
    "name",
    [
        "order_line_labels",
        "house_cap_outliers",
        "spend_standardize",
        "geocoder_reply_locations",
    ],
)
def test_row_wise_transforms_do_not_shuffle(spark, tiny_dir, name):
    assert not re.search(r"\bExchange", physical_plan(JOBS[name](spark, tiny_dir)))


@pytest.mark.parametrize("name", ["best_seller", "delivery_report", "card_histograms"])
def test_global_aggregates_avoid_cross_join(spark, tiny_dir, name):
    assert not re.search(
        "Cartesian|NestedLoop", physical_plan(JOBS[name](spark, tiny_dir))
    )


def test_lookup_table_is_broadcast_only_below_threshold(spark, tiny_dir):
    assert "BroadcastHashJoin" in physical_plan(
        JOBS["favourite_product"](spark, tiny_dir)
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10"}):
        assert "Broadcast" not in physical_plan(
            JOBS["favourite_product"](spark, tiny_dir)
        )


def test_listings_are_parsed_once_and_partially_aggregated_before_single_shuffle(
    spark, tiny_dir
):
    pages_df = read_table(spark, tiny_dir, "listing_pages")
    plan = physical_plan(
        listings.refine_listings(listings.extract_cards(pages_df)).filter("room > 1")
    )
    operators = ("regexp_extract_all", "ArrowEvalPython", "partial_min_by", "Exchange")
    assert [plan.count(operator) for operator in operators] == [1, 1, 1, 1]


def test_geocoder_response_and_best_candidate_are_each_parsed_once(spark, tiny_dir):
    postcodes_df = locations.resolve_postcode_coordinates(
        read_table(spark, tiny_dir, "geocoder_replies")
    )
    assert physical_plan(postcodes_df).count("from_json") == 2


def test_purchases_view_salts_hot_customer_key(spark, small_dir, monkeypatch):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 3_000)
    JOBS["loyalty_report"](spark, small_dir)
    view_df = spark.table("loyalty_purchases")
    assert "_salt" in physical_plan(view_df)
    assert view_df.count() == read_table(spark, small_dir, "purchases").count()


@pytest.mark.parametrize("hot", [False, True])
@pytest.mark.parametrize("name", ["membership_flag", "member_ranking"])
def test_sort_and_join_parallelism_scales_with_purchase_count(
    spark, tmp_path, monkeypatch, name, hot
):
    num_tasks = 3 * max(spark.sparkContext.defaultParallelism, 8)
    dates = [datetime.date(2021, 1, day) for day in range(1, 29)]
    data_dir = write_tables(
        tmp_path,
        purchases=[
            {"customer_id": n % 97, "order_date": dates[n % 28], "product_id": "1"}
            for n in range(50 * num_tasks)
        ],
        loyalty_members=[
            {"customer_id": n, "join_date": dates[n % 28]} for n in range(60)
        ],
        code_lists=[
            {"list_name": "menu", "code": "1", "entry_name": "sushi", "price": 10}
        ],
    )
    monkeypatch.setattr(layout, "ROWS_PER_TASK", 50)
    monkeypatch.setattr(
        joins, "_hot_keys", lambda _, keys: [(0, dates[0])[: len(keys)]] * hot
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = JOBS[name](spark, data_dir)
        shuffle_pattern = (
            rf"hashpartitioning\(customer_id[^)]*, {num_tasks}\), ENSURE_REQUIREMENTS"
        )
        assert re.search(shuffle_pattern, physical_plan(result_df))
        assert_same_rows(result_df, run_reference_query(data_dir, name))
    if name == "membership_flag":
        assert len(result_df.inputFiles()) >= num_tasks
