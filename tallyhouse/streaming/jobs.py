"""Entry points for jobs that read an input table as a file stream.

Each run processes the files added to the table's directory since the last run with the same
``output_dir``, and returns the updated output table.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models.regression import WeightTable
from tallyhouse.plans.loyalty.analyses import BONUS_PRODUCT
from tallyhouse.plans.rentals import jobs as rentals
from tallyhouse.sources.code_lists import read_menu
from tallyhouse.sources.storage import OutputDirectory, is_write_complete
from tallyhouse.streaming import live_tables
from tallyhouse.streaming.files import read_table_stream


def listings_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract and parse listings from new pages, appending each home to ``listings`` once."""
    output = OutputDirectory(spark, output_dir)
    return live_tables.append_new_listings(
        read_table_stream(data_dir, "listing_pages", output), output
    )


def rent_scoring_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_path: str | None = None,
) -> DataFrame:
    """Score new rent requests, appending one prediction per request to ``streamed_rent_answers``.

    If ``model_path`` is not given, the first run trains a model with ``rent_lasso_fit`` and saves
    it in the output directory. Later runs reuse that model.
    """
    output = OutputDirectory(spark, output_dir)
    if model_path is None:
        model_path = output.path(rentals.MODEL_TABLE)
        if not is_write_complete(spark, model_path):
            rentals.rent_lasso_fit(spark, data_dir, output.root)
    requests_df = read_table_stream(data_dir, "rent_requests", output)
    return live_tables.score_rent_requests(
        requests_df, WeightTable.load(spark, model_path), output
    )


def loyalty_points_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    bonus_product: str = BONUS_PRODUCT,
) -> DataFrame:
    """Update each customer's point balance in ``loyalty_balances`` from new purchases."""
    output = OutputDirectory(spark, output_dir)
    purchases_df = read_table_stream(data_dir, "purchases", output)
    menu_df = read_menu(spark, data_dir)
    return live_tables.update_loyalty_balances(
        purchases_df, menu_df, output, bonus_product
    )


def order_volume_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the hourly pizza counts in ``hourly_volume`` from new order lines."""
    output = OutputDirectory(spark, output_dir)
    order_lines_df = read_table_stream(data_dir, "customer_orders", output)
    return live_tables.update_hourly_volume(order_lines_df, output)
