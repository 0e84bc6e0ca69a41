"""Entry points for loyalty program jobs. Input tables: purchases, loyalty_members, code_lists."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.joins import join_lookup
from tallyhouse.plans.loyalty import analyses
from tallyhouse.plans.loyalty.analyses import BONUS_PRODUCT
from tallyhouse.sources.code_lists import read_menu
from tallyhouse.sources.storage import OutputDirectory
from tallyhouse.sources.tables import read_table

PURCHASES_VIEW = "loyalty_purchases"

# Welcome promotion: inclusive end date, and the number of days after joining at the bonus rate.
PROMOTION_CUTOFF = datetime.date(2021, 1, 30)
PROMOTION_BONUS_DAYS = 7

FRIDAY = 5


def _read_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "purchases")


def _read_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loyalty_members").select(
        "customer_id", "join_date"
    )


def _read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.with_menu(
        _read_purchases(spark, data_dir), read_menu(spark, data_dir)
    )


def _read_input_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        _read_purchases(spark, data_dir),
        read_menu(spark, data_dir),
        _read_members(spark, data_dir),
    )


def loyalty_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    bonus_product: str = BONUS_PRODUCT,
) -> DataFrame:
    """Report each customer's spend, visits, points and pre-membership purchase totals.

    Writes ``loyalty_report`` and registers the purchases, enriched with product name, price and
    join date, as the temp view ``loyalty_purchases``.
    """
    sales = _read_sales(spark, data_dir)
    members = _read_members(spark, data_dir)
    join_lookup(sales, members, ["customer_id"]).createOrReplaceTempView(PURCHASES_VIEW)
    report = analyses.build_customer_report(sales, members, bonus_product)
    return OutputDirectory(spark, output_dir).replace("loyalty_report", report)


def customer_spend_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by total spend, in descending order."""
    return analyses.rank_customers_by_spend(_read_sales(spark, data_dir))


def visit_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct purchase dates per customer, in descending order."""
    return analyses.visit_days(_read_purchases(spark, data_dir)).orderBy(
        F.desc("visited_days"), "customer_id"
    )


def loyalty_points(
    spark: SparkSession, data_dir: str, *, bonus_product: str = BONUS_PRODUCT
) -> DataFrame:
    """Return each customer's points balance, in descending order."""
    return analyses.compute_point_balances(
        _read_sales(spark, data_dir), bonus_product
    ).orderBy(F.desc("total_score"), "customer_id")


def first_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first product each customer purchased."""
    return analyses.get_first_purchases(
        _read_purchases(spark, data_dir), read_menu(spark, data_dir)
    )


def best_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most purchased product on the menu, including ties."""
    return analyses.get_best_sellers(
        _read_purchases(spark, data_dir), read_menu(spark, data_dir)
    )


def unique_customers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct customers per product and overall."""
    return analyses.estimate_distinct_buyers(_read_purchases(spark, data_dir))


def favourite_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's most purchased products, including ties."""
    return analyses.get_favourite_products(_read_sales(spark, data_dir))


def first_after_joining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first product each member purchased after their join date."""
    return analyses.get_purchases_nearest_join_date(
        *_read_input_tables(spark, data_dir), "after"
    )


def last_before_joining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last product each member purchased before their join date."""
    return analyses.get_purchases_nearest_join_date(
        *_read_input_tables(spark, data_dir), "before"
    )


def spend_before_joining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's item count and total spend before their join date."""
    return analyses.compute_spend_before_joining(
        _read_sales(spark, data_dir), _read_members(spark, data_dir)
    )


def promo_points(
    spark: SparkSession,
    data_dir: str,
    *,
    customers: Sequence[int] | None = None,
    cutoff: datetime.date | str = PROMOTION_CUTOFF,
    bonus_days: int = PROMOTION_BONUS_DAYS,
    bonus_product: str = BONUS_PRODUCT,
) -> DataFrame:
    """Sum points per member through ``cutoff``, with double points during the welcome period."""
    sales = _read_sales(spark, data_dir)
    members = _read_members(spark, data_dir)
    return analyses.compute_promotion_points(
        sales, members, cutoff, bonus_days, bonus_product, customers
    )


def membership_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number all purchases in date order and flag those made as a member."""
    return analyses.number_purchases(*_read_input_tables(spark, data_dir))


def member_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each customer's purchases as a member by date; other purchases get a null rank."""
    return analyses.rank_member_purchases(*_read_input_tables(spark, data_dir))


def signups_by_week(
    spark: SparkSession, data_dir: str, *, first_day: int = FRIDAY
) -> DataFrame:
    """Count signups by week of the year; ``first_day`` is 1 for Monday to 7 for Sunday."""
    return analyses.count_weekly_signups(_read_members(spark, data_dir), first_day)
