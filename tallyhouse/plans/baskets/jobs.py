"""Entry points for market basket analysis. Input tables: purchases and code_lists.

By default, a basket is a customer's entire purchase history. Set ``basket_key`` to
``["customer_id", "order_date"]`` for one basket per visit.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.operators import itemsets, profiling
from tallyhouse.operators.encoding import Vocabulary
from tallyhouse.sources.code_lists import read_menu
from tallyhouse.sources.storage import OutputDirectory, materialize
from tallyhouse.sources.tables import read_table

BASKET_KEY = ("customer_id",)
NAME_SEPARATOR = "|"

# Minimum support (fraction of baskets) for a frequent itemset, and minimum confidence for a rule.
MIN_SUPPORT = 0.03
MIN_CONFIDENCE = 0.3


def _read_purchases_with_menu(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "purchases").join(
        read_menu(spark, data_dir), "product_id"
    )


def _mine_frequent_itemsets(
    spark: SparkSession, data_dir: str, basket_key: Sequence[str], min_support: float
) -> DataFrame:
    baskets_df = itemsets.build_baskets(
        _read_purchases_with_menu(spark, data_dir), basket_key, "product_name"
    )
    return itemsets.frequent_itemsets(baskets_df, min_support)


def _build_itemset_report(itemsets_df: DataFrame) -> DataFrame:
    return itemsets_df.select(
        F.array_join("items", NAME_SEPARATOR).alias("itemset"),
        F.size("items").alias("item_count"),
        "basket_count",
        "support",
    ).orderBy(F.desc("basket_count"), "itemset")


def _build_rule_report(itemsets_df: DataFrame, min_confidence: float) -> DataFrame:
    formatted_cols = {
        name: F.array_join(name, NAME_SEPARATOR)
        for name in ("antecedents", "consequents")
    }
    return itemsets.association_rules(itemsets_df, min_confidence).withColumns(
        formatted_cols
    )


def basket_top_rules(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    basket_key: Sequence[str] = BASKET_KEY,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    top: int = 10,
) -> DataFrame:
    """Return the product association rules with the highest confidence.

    Also writes ``frequent_itemsets`` and ``basket_missing_cells``.
    """
    itemsets_df = _mine_frequent_itemsets(spark, data_dir, basket_key, min_support)
    purchases_df = read_table(spark, data_dir, "purchases")
    OutputDirectory(spark, output_dir).replace_all(
        {
            "frequent_itemsets": _build_itemset_report(itemsets_df),
            "basket_missing_cells": profiling.summarize_missing_cells(
                {"purchases": purchases_df}
            ),
        }
    )
    sort_cols = [F.desc("confidence"), "antecedents", "consequents"]
    top_rules_df = (
        _build_rule_report(itemsets_df, min_confidence).orderBy(*sort_cols).limit(top)
    )
    rank = F.row_number().over(Window.orderBy(*sort_cols)).alias("rule_rank")
    return top_rules_df.select(
        rank, "antecedents", "consequents", "support", "confidence", "lift"
    )


def frequent_itemsets(
    spark: SparkSession,
    data_dir: str,
    *,
    basket_key: Sequence[str] = BASKET_KEY,
    min_support: float = MIN_SUPPORT,
) -> DataFrame:
    """Return all product itemsets that meet ``min_support``, most frequent first."""
    return _build_itemset_report(
        _mine_frequent_itemsets(spark, data_dir, basket_key, min_support)
    )


def association_rules(
    spark: SparkSession,
    data_dir: str,
    *,
    basket_key: Sequence[str] = BASKET_KEY,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Return all association rules that meet the thresholds, with their strength metrics."""
    return _build_rule_report(
        _mine_frequent_itemsets(spark, data_dir, basket_key, min_support),
        min_confidence,
    )


def basket_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Rank each customer's rule-based recommendations, excluding products already purchased."""
    purchases_df = _read_purchases_with_menu(spark, data_dir)
    baskets_df = materialize(
        itemsets.build_baskets(purchases_df, BASKET_KEY, "product_name")
    )
    itemsets_df = itemsets.frequent_itemsets(baskets_df, min_support)
    recommendations_df = itemsets.suggest_items(
        baskets_df, itemsets_df, min_confidence, NAME_SEPARATOR
    )
    return recommendations_df.withColumnRenamed("item", "product_name")


def basket_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build each customer's basket and its row in the binary customer-product matrix.

    Writes the product name for each matrix column to ``basket_columns``.
    """
    purchases_df = _read_purchases_with_menu(spark, data_dir).filter(
        "customer_id IS NOT NULL"
    )
    product_vocab = Vocabulary.learn(purchases_df, ["product_name"])
    columns_df = product_vocab.table.selectExpr(
        "slot + 1 AS column_position", "level AS product_name"
    )
    OutputDirectory(spark, output_dir).replace("basket_columns", columns_df)
    matrix_df = itemsets.basket_flags(purchases_df, BASKET_KEY, product_vocab)
    return matrix_df.withColumnRenamed("items", "products")
