"""Tests for job behaviour beyond row contents: ordering, parameters, output tables and views."""

import datetime as dt

import pytest

from tallyhouse import cli
from tallyhouse.catalog import get_all_jobs
from tallyhouse.operators.encoding import Vocabulary
from tallyhouse.operators.scaling import Scaler
from tallyhouse.plans.delivery.kitchen import SUPREME_PIZZA, upsert_pizza
from tallyhouse.plans.delivery.revenue import PriceList
from tallyhouse.plans.houses.features import filled
from tallyhouse.plans.trade import analyses as trade
from tallyhouse.sources.sharded_table import read_by_key
from tallyhouse.sources.tables import read_table, create_literal_df
from tests.support import assert_same_rows, run_reference_query, collect_rows

JOBS = get_all_jobs()


@pytest.mark.parametrize(
    ("name", "column", "descending"),
    [
        ("customer_spend_ranked", "list_position", False),
        ("visit_days", "visited_days", True),
        ("loyalty_points", "total_score", True),
        ("deliveries_by_runner", "delivered_order", True),
        ("prep_time_by_order", "pickup_duration_min", False),
        ("delivery_speed", "speed_km_per_hour", True),
        ("race_poles_by_circuit", "first_grid_count", True),
        ("race_wins_by_season", "first_podium_count", True),
        ("race_best_finish", "season", True),
        ("frequent_itemsets", "support", True),
    ],
)
def test_output_is_sorted_with_nulls_last(spark, small_dir, name, column, descending):
    values = [row[column] for row in JOBS[name](spark, small_dir).collect()]
    sorted_non_null = sorted(
        (value for value in values if value is not None), reverse=descending
    )
    assert values == sorted_non_null + [None] * (len(values) - len(sorted_non_null))


def test_loyalty_report_overwrites_output_and_registers_view(
    spark, awkward_dir, tmp_path
):
    JOBS["loyalty_report"](spark, awkward_dir, str(tmp_path))
    JOBS["loyalty_report"](spark, awkward_dir, str(tmp_path), bonus_product="ramen")
    output_df = spark.read.parquet(str(tmp_path / "loyalty_report"))
    assert collect_rows(output_df.filter("customer_id = 5").select("total_score")) == [
        (140,)
    ]
    view_df = spark.table("loyalty_purchases")
    assert_same_rows(
        view_df,
        run_reference_query(awkward_dir, "joined_purchases").select(view_df.columns),
    )


def test_promo_points_accepts_parameters(spark, awkward_dir):
    options = {"cutoff": dt.date(2021, 1, 17), "bonus_days": 0, "bonus_product": "none"}
    points_df = JOBS["promo_points"](spark, awkward_dir, customers=[1], **options)
    assert collect_rows(points_df) == [(1, 2 * 12 * 10 + (10 + 7) * 20 + 12 * 10)]


def test_delivery_report_writes_typed_tables_and_registers_view(
    spark, awkward_dir, tmp_path
):
    for _ in range(2):
        JOBS["delivery_report"](spark, awkward_dir, str(tmp_path))
    for table in ("runner_orders", "customer_orders"):
        output_df = spark.read.parquet(str(tmp_path / f"{table}_refined"))
        assert_same_rows(output_df, run_reference_query(awkward_dir, f"{table}_refine"))
    view_df = spark.table("delivery_lines")
    assert_same_rows(
        view_df,
        run_reference_query(awkward_dir, "runs_with_lines").select(view_df.columns),
    )


def test_prices_and_courier_rate_are_configurable(spark, awkward_dir):
    prices = PriceList(
        pizza=1, pizza_exceptions={}, extra=0, extra_exceptions={"4": 100}
    )
    revenue_df = JOBS["revenue_with_extras"](spark, awkward_dir, prices=prices)
    assert collect_rows(revenue_df) == [(9, 200, 209)]
    income_df = JOBS["net_income"](spark, awkward_dir, prices=prices, rate_per_km=2)
    assert collect_rows(income_df) == [(7, 57.0, -50.0, 5)]


def test_upsert_pizza_is_idempotent(spark, awkward_dir, tmp_path):
    menu_df = JOBS["pizza_menu_extend"](spark, awkward_dir, str(tmp_path))
    assert_same_rows(upsert_pizza(menu_df, SUPREME_PIZZA), menu_df)
    assert spark.read.parquet(str(tmp_path / "pizza_names")).columns == [
        "pizza_code",
        "pizza_name",
    ]


def test_keyed_race_results_are_registered_as_view(spark, tiny_dir, awkward_dir):
    JOBS["race_results_keyed"](spark, tiny_dir)
    JOBS["race_best_finish"](spark, awkward_dir)
    expected = run_reference_query(awkward_dir, "race_results_keyed")
    assert_same_rows(spark.sql("SELECT * FROM race_results_keyed"), expected)


def test_trade_report_can_be_read_by_economy_key(spark, awkward_dir, tmp_path):
    JOBS["trade_dependency_report"](spark, awkward_dir, str(tmp_path))
    for table in (
        "import_table",
        "sector_dependency",
        "sector_hierarchy",
        "import_origins",
    ):
        expected = [
            row
            for row in collect_rows(run_reference_query(awkward_dir, table))
            if row[0] == "AA"
        ]
        assert_same_rows(
            read_by_key(spark, str(tmp_path / table), "home", "AA"), expected
        )


def test_trade_tables_support_arbitrary_sector_columns(spark):
    supply_df = create_literal_df(
        spark,
        [
            ("H", "A", "", "X", 822_000.0, 93.0),
            ("H", "GO", "", "TOT", 7_000_000.0, 66_746.0),
        ],
        """home string, sector_code string, sector_name string, country string,
           `C10-C12` double, `R.S` double""",
    )
    assert collect_rows(
        trade.economy_dependency(trade.compute_economy_totals(supply_df))
    ) == [("H", 822_093, 7_066_746, 12, 11.6, "7,066,746 millions of US$")]
    expected_origins = [("H", "C10-C12", "X", 822_000.0, 1), ("H", "R.S", "X", 93.0, 1)]
    assert_same_rows(trade.import_origins(supply_df), expected_origins)


def test_basket_and_profile_jobs_write_auxiliary_tables(spark, awkward_dir, tmp_path):
    for name in ("basket_top_rules", "basket_matrix", "card_describe"):
        JOBS[name](spark, awkward_dir, str(tmp_path))

    def read_output(table):
        return spark.read.parquet(str(tmp_path / table))

    assert_same_rows(
        read_output("frequent_itemsets"),
        run_reference_query(awkward_dir, "frequent_itemsets"),
    )
    assert read_output("basket_missing_cells").first().null_cells == 8
    item_names = sorted(
        {
            item
            for _, item in collect_rows(
                run_reference_query(awkward_dir, "basket_items")
            )
        }
    )
    assert_same_rows(read_output("basket_columns"), enumerate(item_names, 1))
    assert [row[0] for row in collect_rows(read_output("card_preview"))] == [
        0,
        1,
        2,
        3,
        4,
    ]


def test_topping_changes_are_sorted_by_type_then_descending_count(spark, tiny_dir):
    changes = collect_rows(JOBS["topping_change_counts"](spark, tiny_dir))
    assert changes == sorted(changes, key=lambda change: (change[0], -change[2]))


def test_checked_requests_are_partitioned_by_validity(spark, awkward_dir, tmp_path):
    JOBS["rent_request_validation"](spark, awkward_dir, str(tmp_path))
    valid_df, invalid_df = (
        spark.read.parquet(
            str(tmp_path / "checked_requests" / f"is_valid={partition_value}")
        )
        for partition_value in ("true", "false")
    )
    assert collect_rows(valid_df.select("request_id")) == [(1,)]
    violations = collect_rows(invalid_df.select("area_square_meter", "violations"))
    assert len(violations) == 4
    assert (19, ["area_square_meter"]) in violations


def test_saved_scaler_and_vocabulary_reproduce_job_output(spark, awkward_dir, tmp_path):
    scaled_df = JOBS["spend_standardize"](spark, awkward_dir, str(tmp_path))
    scaler = Scaler.from_table(spark.read.parquet(str(tmp_path / "spend_scaler")))
    members_df = read_table(spark, awkward_dir, "loyalty_members").drop("join_date")
    assert_same_rows(scaler.apply(members_df), scaled_df)

    encoded_df = JOBS["house_one_hot"](spark, awkward_dir, str(tmp_path)).drop("width")
    vocabulary = Vocabulary.from_table(
        spark.read.parquet(str(tmp_path / "house_vocabulary"))
    )
    houses_df = filled(read_table(spark, awkward_dir, "houses"))
    assert_same_rows(
        vocabulary.with_hot_slots(houses_df).select(encoded_df.columns), encoded_df
    )


def test_sector_include_and_exclude_filters(spark, awkward_dir):
    origins_df = JOBS["import_origins"](spark, awkward_dir)
    filtered_df = JOBS["import_origins"](spark, awkward_dir, sectors=["s02"])
    assert_same_rows(filtered_df, origins_df.filter("using_sector = 's02'"))
    all_sectors_df = JOBS["sector_hierarchy"](spark, awkward_dir, excluded_sectors=[])
    assert ("Treaties",) in collect_rows(all_sectors_df.select("sector_name"))


def test_cli_lists_and_runs_jobs(spark, awkward_dir, tmp_path, capsys):
    cli.main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(JOBS)

    options = ["--set", "customers=[1]", "--set", "cutoff=2021-01-09"]
    cli.main(
        [
            "run",
            "promo_points",
            awkward_dir,
            "--save",
            str(tmp_path / "points"),
            *options,
        ]
    )
    assert "total_score" in capsys.readouterr().out
    assert collect_rows(spark.read.parquet(str(tmp_path / "points"))) == [(1, 240)]

    cli.main(["run", "order_ratings", awkward_dir, "--output", str(tmp_path)])
    assert (tmp_path / "order_ratings" / "_SUCCESS").exists()

    with pytest.raises(SystemExit):
        cli.main(["run", "promo_points", awkward_dir, "--set", "colour=red"])
    assert "no parameter colour" in capsys.readouterr().err
