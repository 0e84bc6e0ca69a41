"""Incremental table updates from streaming DataFrames, reusing the batch transformations.

Each function processes all available data and returns its output table. Checkpoints and state are
stored next to the table, so the next call with the same ``output`` resumes where the previous one
finished or was interrupted. No watermark is set, so late data is never dropped.
"""

from pyspark.sql import DataFrame

from tallyhouse.models.regression import WeightTable
from tallyhouse.plans.delivery import orders
from tallyhouse.plans.loyalty import analyses as loyalty
from tallyhouse.plans.rentals import listings, rents
from tallyhouse.sources.storage import OutputDirectory
from tallyhouse.streaming.files import (
    append_stream,
    deduplicate_stream,
    upsert_aggregates,
)


def append_new_listings(pages_df: DataFrame, output: OutputDirectory) -> DataFrame:
    """Extract and parse listing cards from new pages, deduplicate by home and append them."""
    cards_df = listings.parse_cards(listings.extract_cards(pages_df)).select(
        *listings.HOME_COLUMNS
    )
    return append_stream(
        deduplicate_stream(cards_df, listings.HOME_KEY), output, "listings"
    )


def score_rent_requests(
    requests_df: DataFrame, model: WeightTable, output: OutputDirectory
) -> DataFrame:
    """Append one rent prediction per request, deduplicating redelivered requests."""
    scored_df = rents.with_predicted_rent(requests_df, model)
    predictions_df = scored_df.select("request_id", "requested_at", "predicted_rent")
    return append_stream(
        deduplicate_stream(predictions_df, ["request_id"]),
        output,
        "streamed_rent_answers",
    )


def update_loyalty_balances(
    purchases_df: DataFrame,
    menu_df: DataFrame,
    output: OutputDirectory,
    bonus_product: str = loyalty.BONUS_PRODUCT,
) -> DataFrame:
    """Upsert each customer's purchase count and point balance."""
    balances_df = loyalty.compute_point_balances(
        loyalty.with_menu(purchases_df, menu_df), bonus_product
    )
    return upsert_aggregates(balances_df, ["customer_id"], output, "loyalty_balances")


def update_hourly_volume(
    order_lines_df: DataFrame, output: OutputDirectory
) -> DataFrame:
    """Upsert the number of pizzas ordered per clock hour, including late-arriving order lines."""
    volume_df = orders.compute_hourly_volume(order_lines_df)
    return upsert_aggregates(volume_df, ["hour_start"], output, "hourly_volume")
