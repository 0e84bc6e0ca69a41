"""Revenue and cost calculations for delivered orders."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import sum_or_zero
from tallyhouse.functions.text import list_tokens
from tallyhouse.plans.delivery.cleaning import filter_delivered


@dataclass(frozen=True)
class PriceList:
    """Default pizza and extra prices in whole dollars, with overrides by pizza or topping code."""

    pizza: int
    pizza_exceptions: Mapping[int, int]
    extra: int
    extra_exceptions: Mapping[str, int]

    def pizza_price(self) -> Column:
        """Return the base price of an order line, excluding extras."""
        price = F.lit(self.pizza)
        for pizza_id, override_price in self.pizza_exceptions.items():
            price = F.when(F.col("pizza_id") == pizza_id, override_price).otherwise(
                price
            )
        return price

    def extras_price(self) -> Column:
        """Return the price of an order line's extras. Duplicates are charged per occurrence."""
        extras = list_tokens(F.col("extras"))
        price = F.size(extras) * self.extra
        for topping, override_price in self.extra_exceptions.items():
            occurrences = F.size(extras) - F.size(F.array_remove(extras, topping))
            price += occurrences * (override_price - self.extra)
        return price


# Default prices and courier pay rate per kilometre.
STANDARD_PRICES = PriceList(
    pizza=10, pizza_exceptions={1: 12}, extra=1, extra_exceptions={"4": 2}
)
COURIER_RATE_PER_KM = 0.3


def _compute_revenue_per_delivery(
    runner_orders: DataFrame, order_lines: DataFrame, prices: PriceList
) -> DataFrame:
    """Return one row per delivered order, with revenue split into ``pizzas`` and ``extras``."""
    order_totals = order_lines.groupBy("order_id").agg(
        F.sum(prices.pizza_price()).alias("pizzas"),
        F.sum(prices.extras_price()).alias("extras"),
    )
    return filter_delivered(runner_orders).join(order_totals, "order_id", "left")


def compute_revenue_with_extras(
    runner_orders: DataFrame,
    order_lines: DataFrame,
    prices: PriceList = STANDARD_PRICES,
) -> DataFrame:
    """Return a single row with the base, extras and total revenue from delivered pizzas."""
    return (
        _compute_revenue_per_delivery(runner_orders, order_lines, prices)
        .agg(
            sum_or_zero("pizzas").alias("base_sales"),
            sum_or_zero("extras").alias("extras_sales"),
        )
        .selectExpr("*", "base_sales + extras_sales AS total_sales")
    )


def net_income(
    runner_orders: DataFrame,
    order_lines: DataFrame,
    prices: PriceList = STANDARD_PRICES,
    rate_per_km: float = COURIER_RATE_PER_KM,
) -> DataFrame:
    """Return a single row with pizza revenue minus courier pay, which is incurred once per order.

    Deliveries with a null distance cannot be costed, so they are excluded from both revenue and
    expenses and counted in ``skipped_orders``.
    """
    has_distance = F.isnotnull("distance_km")
    totals = _compute_revenue_per_delivery(runner_orders, order_lines, prices).agg(
        sum_or_zero(F.when(has_distance, F.col("pizzas"))).alias("total_sales"),
        (sum_or_zero("distance_km") * rate_per_km).alias("travel_expense"),
        F.count_if(~has_distance).alias("skipped_orders"),
    )
    return totals.selectExpr(
        "total_sales",
        "travel_expense",
        "total_sales - travel_expense AS net_income",
        "skipped_orders",
    )
