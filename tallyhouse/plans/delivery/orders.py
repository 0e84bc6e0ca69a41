"""Order metrics by pizza, time and customer.

Order lines are pre-aggregated per order before they are joined to runner orders, so very large
orders do not skew the join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import minutes_between, truncate_to_hour, weekday_name
from tallyhouse.functions.numbers import sum_or_zero
from tallyhouse.operators.joins import join_lookup
from tallyhouse.plans.delivery.cleaning import filter_delivered
from tallyhouse.plans.delivery.couriers import speed_km_per_hour
from tallyhouse.plans.delivery.kitchen import with_pizza_name
from tallyhouse.plans.delivery.revenue import STANDARD_PRICES, PriceList


def compute_summary_metrics(
    runner_orders: DataFrame,
    order_lines: DataFrame,
    prices: PriceList = STANDARD_PRICES,
) -> DataFrame:
    """Return a single row of summary metrics.

    The metrics are pizzas ordered, distinct customers, largest delivery size, delivered pizzas
    with both exclusions and extras, delivery duration range and total sales.
    """
    order_totals = order_lines.groupBy("order_id").agg(
        F.count("pizza_id").alias("pizzas"),
        F.expr(
            "count_if(exclusions IS NOT NULL AND extras IS NOT NULL) AS doubly_changed"
        ),
        F.sum(prices.pizza_price()).alias("sales"),
    )
    delivery_metrics = (
        filter_delivered(runner_orders)
        .join(order_totals, "order_id", "left")
        .agg(
            F.expr("max(coalesce(pizzas, 0)) AS max_delivered_pizza"),
            sum_or_zero("doubly_changed").alias("exclu_extra_count"),
            sum_or_zero("sales").alias("total_sales"),
        )
    )
    return delivery_metrics.select(
        order_lines.agg(F.count("pizza_id")).scalar().alias("order_count"),
        order_lines.agg(F.count_distinct("customer_id"))
        .scalar()
        .alias("unique_customer_order"),
        "max_delivered_pizza",
        "exclu_extra_count",
        runner_orders.selectExpr("max(duration_min) - min(duration_min)")
        .scalar()
        .alias("max_min_diff"),
        "total_sales",
    )


def _count_known_pizzas(
    order_lines: DataFrame, pizzas: DataFrame, *extra_keys: str
) -> DataFrame:
    """Count lines with a known pizza as ``named``, by order, pizza name and ``extra_keys``."""
    return (
        with_pizza_name(order_lines, pizzas)
        .groupBy("order_id", "pizza_name", *extra_keys)
        .agg(F.count("pizza_name").alias("named"))
    )


def count_delivered_by_pizza(
    runner_orders: DataFrame, order_lines: DataFrame, pizzas: DataFrame
) -> DataFrame:
    """Count delivered pizzas by name. Unknown pizzas and empty orders appear with a null name."""
    return (
        filter_delivered(runner_orders)
        .join(_count_known_pizzas(order_lines, pizzas), "order_id", "left")
        .groupBy("pizza_name")
        .agg(sum_or_zero("named").alias("delivered_pizza"))
    )


def count_ordered_by_customer(
    runner_orders: DataFrame, order_lines: DataFrame, pizzas: DataFrame
) -> DataFrame:
    """Count pizzas by customer and pizza name, across all orders assigned to a courier."""
    pizza_counts = _count_known_pizzas(order_lines, pizzas, "customer_id")
    return (
        runner_orders.join(pizza_counts, "order_id", "left")
        .groupBy("customer_id", "pizza_name")
        .agg(sum_or_zero("named").alias("ordered_pizza"))
    )


def count_changes_by_customer(
    runner_orders: DataFrame, order_lines: DataFrame
) -> DataFrame:
    """Count each customer's delivered pizzas with and without changes to the recipe."""
    is_unchanged = F.isnull("exclusions") & F.isnull("extras")
    change_label = (
        F.when(is_unchanged, "No changes").otherwise("Changed").alias("pizza_change")
    )
    return (
        order_lines.groupBy("order_id", "customer_id", change_label)
        .count()
        .join(filter_delivered(runner_orders), "order_id")
        .groupBy("customer_id", "pizza_change")
        .agg(F.sum("count").alias("total_count"))
    )


def compute_hourly_volume(order_lines: DataFrame) -> DataFrame:
    """Count the pizzas ordered in each hour of each day. Supports streaming DataFrames."""
    hour_start = truncate_to_hour(F.col("order_time")).alias("hour_start")
    return order_lines.groupBy(hour_start).agg(F.count("pizza_id").alias("total_count"))


def compute_volume_by_hour_and_weekday(order_lines: DataFrame) -> DataFrame:
    """Count the pizzas ordered per hour of the day and per day of the week, in a single pass."""
    hour_start = F.col("hour_start")
    grains = F.stack(
        F.lit(2),
        *(F.lit("hour"), F.hour(hour_start), F.lit(None)),
        *(F.lit("weekday"), F.lit(None), weekday_name(hour_start)),
    )
    return (
        compute_hourly_volume(order_lines)
        .select(grains.alias("grain", "day_hour", "day_name"), "total_count")
        .groupBy("grain", "day_hour", "day_name")
        .agg(F.sum("total_count").alias("total_count"))
    )


def get_delivered_pizza_details(
    rated_runner_orders: DataFrame, order_lines: DataFrame
) -> DataFrame:
    """Return each delivered pizza with its order's courier, rating, times, size and speed."""
    order_sizes = order_lines.groupBy("order_id").agg(
        F.count("*").alias("total_number_pizza")
    )
    delivered_orders = filter_delivered(rated_runner_orders).join(
        order_sizes, "order_id", "left"
    )
    empty_orders = delivered_orders.filter("total_number_pizza IS NULL").fillna(
        {"total_number_pizza": 0}
    )
    delivered_pizzas = join_lookup(order_lines, delivered_orders, ["order_id"], "inner")
    wait_minutes = minutes_between(F.col("order_time"), F.col("pickup_time"))
    return delivered_pizzas.unionByName(empty_orders, allowMissingColumns=True).select(
        "customer_id",
        "order_id",
        "runner_id",
        "score",
        "order_time",
        "pickup_time",
        wait_minutes.alias("order_pickup_diff_minute"),
        "duration_min",
        "total_number_pizza",
        speed_km_per_hour(),
    )
