"""Readers for the manually maintained lookups in ``code_lists``. Codes are unique within a list.

No broadcast hints are applied. Spark broadcasts a lookup while the table's size is below the
auto-broadcast threshold, and falls back to a shuffle join above it.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.tables import read_table


def _read_code_list(
    spark: SparkSession, data_dir: str, list_name: str, *columns: str
) -> DataFrame:
    entries = read_table(spark, data_dir, "code_lists").filter(
        f"list_name = '{list_name}'"
    )
    return entries.selectExpr(*columns)


def read_menu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the shop's products. Product names are not necessarily unique."""
    columns = ("code AS product_id", "entry_name AS product_name", "price")
    return _read_code_list(spark, data_dir, "menu", *columns)


def read_pizzas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the pizzas, each with its comma-separated topping codes."""
    columns = ("code AS pizza_code", "entry_name AS pizza_name", "toppings")
    return _read_code_list(spark, data_dir, "pizza", *columns)


def read_toppings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the topping codes and names."""
    columns = ("code AS topping_code", "entry_name AS topping_name")
    return _read_code_list(spark, data_dir, "topping", *columns)


def read_sectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the economic sectors, each with its aggregate sector."""
    sector_columns = ("code AS sector_code", "entry_name AS sector_name")
    group_columns = (
        "group_code AS aggregate_sector",
        "group_name AS aggregate_sector_name",
    )
    return _read_code_list(spark, data_dir, "sector", *sector_columns, *group_columns)


def read_neighborhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the mapping from four-character postcode prefix to neighbourhood."""
    columns = ("code AS zipcode_num", "entry_name AS neighborhood")
    return _read_code_list(spark, data_dir, "neighborhood", *columns)
