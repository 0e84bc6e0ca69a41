"""Transformations for recipes, toppings and kitchen labels.

``pizzas`` has ``pizza_code``, ``pizza_name`` and ``toppings``, a comma-separated list of codes.
``toppings`` has ``topping_code`` and ``topping_name``. Codes match as whole tokens, so topping '1'
does not match '10'.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import list_tokens
from tallyhouse.plans.delivery.cleaning import TOPPING_LIST_COLUMNS
from tallyhouse.sources.tables import create_literal_df


class Pizza(NamedTuple):
    """A pizza menu entry."""

    pizza_code: str
    pizza_name: str
    toppings: str


class LabelRule(NamedTuple):
    """A rule that labels order lines for a given pizza with at least these exclusions and extras."""

    label: str
    pizza_id: int
    exclusions: Sequence[str] = ()
    extras: Sequence[str] = ()

    def applies(self) -> Column:
        """Return a boolean column that is true for order lines matching the rule."""
        condition = F.col("pizza_id") == self.pizza_id
        for col_name, required_toppings in (
            ("exclusions", self.exclusions),
            ("extras", self.extras),
        ):
            for topping in required_toppings:
                condition &= F.array_contains(list_tokens(F.col(col_name)), topping)
        return condition


# Custom kitchen labels, in order of precedence.
LABEL_RULES = (
    LabelRule(
        "Meat Lovers - Exclude Cheese, Bacon - Extra Mushroom, Peppers",
        pizza_id=1,
        exclusions=("4", "1"),
        extras=("6", "9"),
    ),
    LabelRule("Meat Lovers - Extra Bacon", pizza_id=1, extras=("1",)),
    LabelRule("Meat Lovers - Exclude Beef", pizza_id=1, exclusions=("3",)),
)

# The pizza with every topping.
SUPREME_PIZZA = Pizza("3", "Supreme", "1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12")


def with_pizza_name(order_lines: DataFrame, pizzas: DataFrame) -> DataFrame:
    """Add ``pizza_name``, which is null for a pizza that is not on the menu."""
    lines_with_code = order_lines.withColumn(
        "pizza_code", order_lines["pizza_id"].cast("string")
    )
    pizza_names = pizzas.select("pizza_code", "pizza_name")
    return lines_with_code.join(pizza_names, "pizza_code", "left").drop("pizza_code")


def explode_ingredients(pizzas: DataFrame, toppings: DataFrame) -> DataFrame:
    """Explode each recipe into one row per topping. Unknown toppings have a null name."""
    exploded = pizzas.withColumn(
        "topping_code", F.explode(list_tokens(pizzas["toppings"]))
    )
    return exploded.join(toppings, "topping_code", "left").select(
        "pizza_name", "topping_name"
    )


def count_topping_changes(order_lines: DataFrame, toppings: DataFrame) -> DataFrame:
    """Count how often each topping appears as an extra and as an exclusion.

    Topping lists have low cardinality, so they are pre-aggregated and each is exploded only once.
    """
    topping_lists = order_lines.unpivot(
        [], list(TOPPING_LIST_COLUMNS), "list_kind", "list"
    ).dropna()
    return (
        topping_lists.groupBy("list_kind", "list")
        .count()
        .withColumn("topping_code", F.explode(list_tokens(F.col("list"))))
        .join(toppings, "topping_code", "left")
        .groupBy("list_kind", "topping_name")
        .agg(F.expr("sum(if(topping_name IS NULL, 0, count)) AS topping_count"))
    )


def label_order_lines(
    order_lines: DataFrame, pizzas: DataFrame, rules: Sequence[LabelRule] = LABEL_RULES
) -> DataFrame:
    """Add ``order_item``: the label of the first matching rule, falling back to the pizza name."""
    label = F.coalesce(
        *(F.when(rule.applies(), rule.label) for rule in rules), "pizza_name"
    )
    return with_pizza_name(order_lines, pizzas).select(
        *order_lines.columns, label.alias("order_item")
    )


def upsert_pizza(pizzas: DataFrame, new_pizza: Pizza) -> DataFrame:
    """Upsert a pizza into the menu, keyed on ``pizza_code``."""
    schema = "pizza_code string, pizza_name string, toppings string"
    other_pizzas = pizzas.filter(pizzas["pizza_code"] != new_pizza.pizza_code)
    return other_pizzas.unionByName(
        create_literal_df(pizzas.sparkSession, [new_pizza], schema)
    )
