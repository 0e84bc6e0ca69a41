"""Clean and cast the two raw order tables. Malformed values never fail the job or drop a row.

The other delivery modules consume the results: runner orders (one row per order assigned to a
courier) and order lines (one row per pizza).
"""

from pyspark.sql import DataFrame

from tallyhouse.functions import text
from tallyhouse.functions.dates import parse_timestamp

# Values that mark an order as cancelled. Any other value means it was delivered.
CANCELLATION_REASONS = ("Restaurant Cancellation", "Customer Cancellation")

TOPPING_LIST_COLUMNS = ("exclusions", "extras")


def clean_runner_orders(raw_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse the manually entered pickup times, distances, durations and cancellations.

    Columns in ``passthrough_cols`` are returned unchanged.
    """
    return raw_df.select(
        "order_id",
        "runner_id",
        parse_timestamp(raw_df["pickup_time"]).alias("pickup_time"),
        text.parse_measurement(raw_df["distance"], "km").alias("distance_km"),
        text.joined_digits(raw_df["duration"], "int").alias("duration_min"),
        text.null_unless_allowed(raw_df["cancellation"], CANCELLATION_REASONS).alias(
            "cancellation"
        ),
        *passthrough_cols,
    )


def clean_order_lines(raw_df: DataFrame) -> DataFrame:
    """Replace placeholders for an empty topping list with null."""
    return raw_df.withColumns(
        {name: text.null_if_placeholder(raw_df[name]) for name in TOPPING_LIST_COLUMNS}
    )


def extract_ratings(raw_runner_orders_df: DataFrame) -> DataFrame:
    """Return the ``score`` of each order that has a customer rating."""
    return raw_runner_orders_df.select("order_id", "score").dropna(subset="score")


def filter_delivered(runner_orders_df: DataFrame) -> DataFrame:
    """Filter out cancelled orders."""
    return runner_orders_df.filter("cancellation IS NULL")
