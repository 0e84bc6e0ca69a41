"""Courier performance metrics: deliveries, pickup wait times, distance and speed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import epoch_minutes
from tallyhouse.functions.numbers import truncated_mean, truncated_quotient
from tallyhouse.plans.delivery.cleaning import filter_delivered


def speed_km_per_hour() -> Column:
    """Return the speed in km/h, or null if distance is null or duration is null or 0."""
    return F.expr("try_divide(60 * distance_km, duration_min) AS speed_km_per_hour")


def compute_speeds(runner_orders_df: DataFrame) -> DataFrame:
    """Return the courier's speed for each order."""
    return runner_orders_df.select("order_id", "runner_id", speed_km_per_hour())


def count_deliveries(runner_orders_df: DataFrame) -> DataFrame:
    """Count delivered orders per courier, omitting couriers with none."""
    return (
        filter_delivered(runner_orders_df)
        .groupBy("runner_id")
        .agg(F.count("*").alias("delivered_order"))
    )


def compute_delivery_rates(runner_orders_df: DataFrame) -> DataFrame:
    """Return each courier's order count, delivery count and percentage delivered."""
    counts_df = runner_orders_df.groupBy("runner_id").agg(
        F.count("*").alias("total_order"),
        F.count_if(F.isnull("cancellation")).alias("delivered_order"),
    )
    return counts_df.selectExpr(
        "*", "100 * delivered_order / total_order AS delivery_percentage"
    )


def compute_order_wait_times(
    runner_orders_df: DataFrame, order_lines_df: DataFrame
) -> DataFrame:
    """Return each order's courier, pizza count and mean minutes from ordering to pickup.

    The mean is truncated toward zero. An order has one pickup time, so its total wait can be
    derived from the count and sum of its lines' order times, which are aggregated before the join.
    """
    order_epoch_minutes = epoch_minutes(F.col("order_time"))
    order_totals_df = order_lines_df.groupBy("order_id").agg(
        F.count("pizza_id").alias("pizzas"),
        F.count("order_time").alias("timed"),
        F.sum(order_epoch_minutes).alias("order_minutes"),
    )
    order_time_count = F.col("timed")
    total_wait = epoch_minutes(F.col("pickup_time")) * order_time_count - F.col(
        "order_minutes"
    )
    return runner_orders_df.join(order_totals_df, "order_id", "left").select(
        "order_id",
        "runner_id",
        F.zeroifnull("pizzas").alias("pizza_count_in_order"),
        truncated_quotient(total_wait, order_time_count).alias("pickup_duration_min"),
    )


def avg_pickup_wait_by_courier(
    runner_orders_df: DataFrame, order_lines_df: DataFrame
) -> DataFrame:
    """Return each courier's mean pickup wait in whole minutes, weighting all orders equally."""
    mean_wait = truncated_mean(F.col("pickup_duration_min")).alias("avg_pickup_min")
    return (
        compute_order_wait_times(runner_orders_df, order_lines_df)
        .groupBy("runner_id")
        .agg(mean_wait)
    )


def avg_distance_by_customer(
    runner_orders_df: DataFrame, order_lines_df: DataFrame
) -> DataFrame:
    """Return each customer's mean delivery distance, weighted by the number of pizzas per order.

    An order with no lines has weight 1 and is grouped under a null ``customer_id``.
    """
    line_counts_df = order_lines_df.groupBy("order_id", "customer_id").count()
    return (
        runner_orders_df.join(line_counts_df, "order_id", "left")
        .withColumn(
            "weight", F.expr("if(distance_km IS NULL, null, coalesce(count, 1))")
        )
        .groupBy("customer_id")
        .agg(F.expr("sum(distance_km * weight) / sum(weight) AS avg_distance_km"))
    )
