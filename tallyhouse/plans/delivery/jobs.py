"""Delivery job entry points. Source tables: customer_orders, runner_orders and code_lists."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.text import register_sql_functions
from tallyhouse.operators.joins import join_children
from tallyhouse.plans.delivery import cleaning, couriers, kitchen, orders, revenue
from tallyhouse.plans.delivery.revenue import (
    COURIER_RATE_PER_KM,
    STANDARD_PRICES,
    PriceList,
)
from tallyhouse.sources.code_lists import read_pizzas, read_toppings
from tallyhouse.sources.storage import OutputDirectory
from tallyhouse.sources.tables import read_table

RUNNER_ORDERS_TABLE = "runner_orders_refined"
ORDER_LINES_TABLE = "customer_orders_refined"
DELIVERY_LINES_VIEW = "delivery_lines"


def _load_runner_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_runner_orders(read_table(spark, data_dir, "runner_orders"))


def _load_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_order_lines(read_table(spark, data_dir, "customer_orders"))


def runner_orders_refine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the free-text fields entered by couriers and write ``runner_orders_refined``.

    Also registers the SQL function ``digits_of(text)`` for digit extraction.
    """
    register_sql_functions(spark)
    return OutputDirectory(spark, output_dir).replace(
        RUNNER_ORDERS_TABLE, _load_runner_orders(spark, data_dir)
    )


def customer_orders_refine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replace placeholder strings in order lines with null; write ``customer_orders_refined``."""
    return OutputDirectory(spark, output_dir).replace(
        ORDER_LINES_TABLE, _load_order_lines(spark, data_dir)
    )


def delivery_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    prices: PriceList = STANDARD_PRICES,
) -> DataFrame:
    """Clean and write both order tables, and return their summary metrics.

    Also registers the temp view ``delivery_lines``: runner orders left-joined to order lines.
    """
    runner_orders, order_lines = OutputDirectory(spark, output_dir).replace_all(
        {
            RUNNER_ORDERS_TABLE: _load_runner_orders(spark, data_dir),
            ORDER_LINES_TABLE: _load_order_lines(spark, data_dir),
        }
    )
    join_children(runner_orders, order_lines, "order_id").createOrReplaceTempView(
        DELIVERY_LINES_VIEW
    )
    return orders.compute_summary_metrics(runner_orders, order_lines, prices)


def delivered_by_pizza(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delivered pizzas by pizza name."""
    return orders.count_delivered_by_pizza(
        _load_runner_orders(spark, data_dir),
        _load_order_lines(spark, data_dir),
        read_pizzas(spark, data_dir),
    )


def ordered_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ordered pizzas by customer and pizza name, including cancelled orders."""
    return orders.count_ordered_by_customer(
        _load_runner_orders(spark, data_dir),
        _load_order_lines(spark, data_dir),
        read_pizzas(spark, data_dir),
    )


def changed_pizzas_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each customer's delivered pizzas with and without changes to the recipe."""
    return orders.count_changes_by_customer(
        _load_runner_orders(spark, data_dir), _load_order_lines(spark, data_dir)
    )


def volume_by_hour_and_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pizzas ordered per hour of the day and per day of the week."""
    return orders.compute_volume_by_hour_and_weekday(_load_order_lines(spark, data_dir))


def order_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the score of every rated order to ``order_ratings``."""
    ratings = cleaning.extract_ratings(read_table(spark, data_dir, "runner_orders"))
    return OutputDirectory(spark, output_dir).replace("order_ratings", ratings)


def delivered_pizza_detail(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each delivered pizza with its customer, courier, rating, times, order size and speed.

    Also writes ``order_ratings``.
    """
    order_ratings(spark, data_dir, output_dir)
    rated_runner_orders = cleaning.clean_runner_orders(
        read_table(spark, data_dir, "runner_orders"), "score"
    )
    return orders.get_delivered_pizza_details(
        rated_runner_orders, _load_order_lines(spark, data_dir)
    )


def deliveries_by_runner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deliveries per courier, sorted by count descending."""
    return couriers.count_deliveries(_load_runner_orders(spark, data_dir)).orderBy(
        F.desc("delivered_order"), "runner_id"
    )


def runner_delivery_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each courier's delivery count and delivery success rate."""
    return couriers.compute_delivery_rates(_load_runner_orders(spark, data_dir))


def pickup_wait_by_runner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each courier's average wait time from order to pickup, in whole minutes."""
    return couriers.avg_pickup_wait_by_courier(
        _load_runner_orders(spark, data_dir), _load_order_lines(spark, data_dir)
    )


def prep_time_by_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's pizza count and minutes until pickup, sorted by wait time ascending."""
    wait_times = couriers.compute_order_wait_times(
        _load_runner_orders(spark, data_dir), _load_order_lines(spark, data_dir)
    )
    return wait_times.drop("runner_id").orderBy(
        F.asc_nulls_last("pickup_duration_min"), "order_id"
    )


def distance_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average delivery distance of each customer's pizzas."""
    return couriers.avg_distance_by_customer(
        _load_runner_orders(spark, data_dir), _load_order_lines(spark, data_dir)
    )


def delivery_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the courier's speed for each order, sorted by speed descending."""
    return couriers.compute_speeds(_load_runner_orders(spark, data_dir)).orderBy(
        F.desc("speed_km_per_hour"), "order_id"
    )


def revenue_with_extras(
    spark: SparkSession, data_dir: str, *, prices: PriceList = STANDARD_PRICES
) -> DataFrame:
    """Compute total revenue from delivered pizzas, including charges for extras."""
    return revenue.compute_revenue_with_extras(
        _load_runner_orders(spark, data_dir), _load_order_lines(spark, data_dir), prices
    )


def net_income(
    spark: SparkSession,
    data_dir: str,
    *,
    prices: PriceList = STANDARD_PRICES,
    rate_per_km: float = COURIER_RATE_PER_KM,
) -> DataFrame:
    """Compute net income as pizza revenue minus per-kilometre courier pay."""
    return revenue.net_income(
        _load_runner_orders(spark, data_dir),
        _load_order_lines(spark, data_dir),
        prices,
        rate_per_km,
    )


def recipe_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ingredients of every pizza by name."""
    return kitchen.explode_ingredients(
        read_pizzas(spark, data_dir), read_toppings(spark, data_dir)
    )


def topping_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each topping is added or excluded, most frequent first per change type."""
    change_counts = kitchen.count_topping_changes(
        _load_order_lines(spark, data_dir), read_toppings(spark, data_dir)
    )
    return change_counts.orderBy("list_kind", F.desc("topping_count"), "topping_name")


def order_line_labels(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: Sequence[kitchen.LabelRule] = kitchen.LABEL_RULES,
) -> DataFrame:
    """Add a kitchen label to each order line based on its exclusions and extras."""
    return kitchen.label_order_lines(
        _load_order_lines(spark, data_dir), read_pizzas(spark, data_dir), rules
    )


def pizza_menu_extend(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pizza: kitchen.Pizza = kitchen.SUPREME_PIZZA,
) -> DataFrame:
    """Upsert a pizza into the menu; overwrite ``pizza_names`` and ``pizza_recipes``. Idempotent."""
    menu = kitchen.upsert_pizza(read_pizzas(spark, data_dir), pizza)
    names, recipes = OutputDirectory(spark, output_dir).replace_all(
        {"pizza_names": menu.drop("toppings"), "pizza_recipes": menu.drop("pizza_name")}
    )
    return names.join(recipes, "pizza_code")
