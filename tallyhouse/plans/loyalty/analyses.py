"""Loyalty program analyses over the purchases, menu and members tables.

``purchases`` has one row per unit purchased: ``customer_id``, ``order_date`` and ``product_id``.
``sales`` is ``purchases`` after ``with_menu``. ``members`` has a ``join_date`` per ``customer_id``.

Purchases can be heavily skewed towards one customer, such as a store's house card, so they are
pre-aggregated by customer and day before joining to members or applying a window function.
"""

import datetime
from collections.abc import Callable, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import week_number
from tallyhouse.functions.numbers import sum_or_zero
from tallyhouse.operators.encoding import Vocabulary
from tallyhouse.operators.joins import join_lookup, as_of_join
from tallyhouse.operators.numbering import with_row_number
from tallyhouse.sources.layout import estimate_partition_count

# Program rules: points per dollar, and the product that always earns the bonus rate.
BASE_POINTS_RATE = 10
BONUS_POINTS_RATE = 20
BONUS_PRODUCT = "sushi"

# 2^14 HyperLogLog registers give distinct counts with a standard error of 0.8%.
_HLL_PRECISION_BITS = 14


def with_menu(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Add ``product_name`` and ``price``; both are null for a product that is not on the menu."""
    return purchases.join(menu, "product_id", "left")


def with_join_date(df: DataFrame, members: DataFrame) -> DataFrame:
    """Add the customer's ``join_date``, which is null for non-members."""
    return df.join(members.select("customer_id", "join_date"), "customer_id", "left")


def _points_expr(bonus_product: str) -> Column:
    rate = F.when(F.col("product_name") == bonus_product, BONUS_POINTS_RATE).otherwise(
        BASE_POINTS_RATE
    )
    return rate * F.col("price").cast("bigint")


def _yes_no_flag(condition: Column) -> Column:
    return F.when(condition, "Y").otherwise("N")


def _select_by_name_rank(
    purchases: DataFrame, menu: DataFrame, select_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``select_fn`` to purchases with ``slot``, the product name's alphabetical rank.

    Spark computes the minimum of an integer with a hash aggregate, but the minimum of a string
    requires a sort aggregate, which takes twice as long.
    """
    vocabulary = Vocabulary.learn(menu, ["product_name"]).table
    name_ranks = vocabulary.selectExpr("level AS product_name", "slot")
    selected = select_fn(
        with_menu(purchases, menu).join(name_ranks, "product_name", "left")
    )
    return selected.join(name_ranks, "slot", "left").select(
        "customer_id", "order_date", "product_name"
    )


def compute_daily_totals(
    sales: DataFrame, bonus_product: str = BONUS_PRODUCT
) -> DataFrame:
    """Aggregate menu ``items``, amount ``spent`` and ``points`` by customer and day."""
    return sales.groupBy("customer_id", "order_date").agg(
        F.count("product_name").alias("items"),
        F.sum("price").alias("spent"),
        F.sum(_points_expr(bonus_product)).alias("points"),
    )


def build_customer_report(
    sales: DataFrame, members: DataFrame, bonus_product: str = BONUS_PRODUCT
) -> DataFrame:
    """Return each customer's spend, visits, points and pre-membership purchase totals."""
    daily_totals = with_join_date(compute_daily_totals(sales, bonus_product), members)
    before_joining = daily_totals["order_date"] < daily_totals["join_date"]
    return daily_totals.groupBy("customer_id").agg(
        F.sum("spent").alias("total_sales"),
        F.count("order_date").alias("visited_days"),
        F.sum("points").alias("total_score"),
        F.sum(F.when(before_joining, daily_totals["items"])).alias(
            "items_before_joining"
        ),
        F.sum(F.when(before_joining, daily_totals["spent"])).alias(
            "spent_before_joining"
        ),
    )


def rank_customers_by_spend(sales: DataFrame) -> DataFrame:
    """Sort customers by descending total spend and assign row numbers."""
    spend = sales.groupBy("customer_id").agg(F.sum("price").alias("total_sales"))
    order_by = [F.desc("total_sales"), "customer_id"]
    return with_row_number(spend, order_by, "list_position", keep_order=True)


def visit_days(purchases: DataFrame) -> DataFrame:
    """Count distinct purchase dates per customer."""
    return purchases.groupBy("customer_id").agg(
        F.count_distinct("order_date").alias("visited_days")
    )


def compute_point_balances(
    sales: DataFrame, bonus_product: str = BONUS_PRODUCT
) -> DataFrame:
    """Return each customer's purchase count and points. Supports streaming DataFrames."""
    return sales.groupBy("customer_id").agg(
        F.count("*").alias("purchase_count"),
        F.sum(_points_expr(bonus_product)).alias("total_score"),
    )


def compute_spend_before_joining(sales: DataFrame, members: DataFrame) -> DataFrame:
    """Sum pre-membership items and spend for each member who purchased before joining."""
    return (
        with_join_date(compute_daily_totals(sales), members)
        .filter("order_date < join_date")
        .groupBy("customer_id")
        .agg(F.sum("items").alias("total_item"), F.sum("spent").alias("total_spent"))
    )


def compute_promotion_points(
    sales: DataFrame,
    members: DataFrame,
    cutoff: datetime.date | str,
    bonus_days: int,
    bonus_product: str = BONUS_PRODUCT,
    customers: Sequence[int] | None = None,
) -> DataFrame:
    """Sum points per member through ``cutoff``, optionally filtered to ``customers``.

    Every product earns the bonus rate from the join date through ``bonus_days`` days later.
    This does not stack with the ``bonus_product`` bonus.
    """
    eligible_sales = sales.filter(F.col("order_date") <= F.lit(cutoff).cast("date"))
    if customers is not None:
        eligible_sales = eligible_sales.filter(
            F.col("customer_id").isin(list(customers))
        )
    daily_totals = compute_daily_totals(eligible_sales, bonus_product).join(
        members, "customer_id"
    )
    is_bonus_day = F.datediff("order_date", "join_date").between(0, bonus_days)
    points = F.when(is_bonus_day, daily_totals["spent"] * BONUS_POINTS_RATE).otherwise(
        daily_totals["points"]
    )
    return daily_totals.groupBy("customer_id").agg(F.sum(points).alias("total_score"))


def get_first_purchases(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Return each customer's earliest dated purchase, breaking ties by product name."""
    # Pack the date and name rank into a single numeric sort key, with null names last.
    sort_key = F.unix_date("order_date") * 2**32 + F.coalesce("slot", F.lit(2**31))
    agg_exprs = [
        F.min_by(name, sort_key).alias(name) for name in ("order_date", "slot")
    ]
    dated_purchases = purchases.filter("order_date IS NOT NULL")
    return _select_by_name_rank(
        dated_purchases, menu, lambda df: df.groupBy("customer_id").agg(*agg_exprs)
    )


def get_purchases_nearest_join_date(
    purchases: DataFrame,
    menu: DataFrame,
    members: DataFrame,
    direction: Literal["before", "after"],
) -> DataFrame:
    """Return each member's last purchase before, or first purchase after, their join date."""

    def select_nearest(df: DataFrame) -> DataFrame:
        return as_of_join(
            df, members, "customer_id", "order_date", "join_date", direction, "slot"
        )

    return _select_by_name_rank(purchases, menu, select_nearest)


def get_best_sellers(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Return the most purchased product names on the menu, including ties."""
    unit_counts = purchases.groupBy("product_id").count()
    totals = (
        menu.join(unit_counts, "product_id", "left")
        .groupBy("product_name")
        .agg(sum_or_zero("count").alias("total_count"))
    )
    return totals.filter(
        F.col("total_count") == totals.agg(F.max("total_count")).scalar()
    )


def estimate_distinct_buyers(purchases: DataFrame) -> DataFrame:
    """Estimate distinct customers per product and overall (``scope`` 'all').

    Only one fixed-size HLL sketch per product and task is shuffled; the total is their union.
    """
    product_sketches = purchases.groupBy("product_id").agg(
        F.count("*").alias("purchase_count"),
        F.hll_sketch_agg("customer_id", _HLL_PRECISION_BITS).alias("buyers"),
    )
    overall_sketch = product_sketches.selectExpr(
        "'all'", "null", "coalesce(sum(purchase_count), 0)", "hll_union_agg(buyers)"
    )
    return (
        product_sketches.selectExpr("'product' AS scope", "*")
        .union(overall_sketch)
        .withColumn("customers", F.zeroifnull(F.hll_sketch_estimate("buyers")))
        .drop("buyers")
    )


def get_favourite_products(sales: DataFrame) -> DataFrame:
    """Return each customer's most purchased product names, including ties."""
    counts = sales.groupBy("customer_id", "product_name").agg(
        F.count("product_name").alias("order_count")
    )
    max_count = F.max("order_count").over(Window.partitionBy("customer_id"))
    return (
        counts.withColumn("highest", max_count)
        .filter("order_count = highest")
        .drop("highest")
    )


def number_purchases(
    purchases: DataFrame, menu: DataFrame, members: DataFrame
) -> DataFrame:
    """Number all purchases in date order and flag those made on or after the join date."""
    order_by = ["order_date", "customer_id", "product_id"]
    num_partitions = estimate_partition_count(purchases)
    numbered = with_row_number(purchases, order_by, "transaction_id", num_partitions)
    member_flag = _yes_no_flag(F.expr("order_date >= join_date")).alias("member")
    return with_menu(
        join_lookup(numbered, members, ["customer_id"], tasks=num_partitions), menu
    ).select(
        "transaction_id",
        "customer_id",
        "order_date",
        "product_name",
        "price",
        member_flag,
    )


def rank_member_purchases(
    purchases: DataFrame, menu: DataFrame, members: DataFrame
) -> DataFrame:
    """Rank each customer's purchases as a member by date (1, 1, 3); others get a null rank.

    Ranks are derived from the running total of daily counts, so no task has to sort a customer's
    individual purchases.
    """
    day_keys = ["customer_id", "order_date"]
    running_count = F.sum("count").over(
        Window.partitionBy("customer_id").orderBy("order_date")
    )
    ranks = (
        with_join_date(purchases.groupBy(*day_keys).count(), members)
        .filter("order_date >= join_date")
        .select(*day_keys, (running_count - F.col("count") + 1).alias("ranking"))
    )
    member_flag = _yes_no_flag(F.isnotnull("ranking")).alias("member")
    return with_menu(
        join_lookup(
            purchases, ranks, day_keys, tasks=estimate_partition_count(purchases)
        ),
        menu,
    ).select(*day_keys, "product_name", "price", member_flag, "ranking")


def count_weekly_signups(members: DataFrame, first_day: int) -> DataFrame:
    """Count signups by week of the year, across all years."""
    week = week_number(F.col("join_date"), first_day).alias("week_num")
    return members.groupBy(week).agg(F.count("*").alias("register_count"))
