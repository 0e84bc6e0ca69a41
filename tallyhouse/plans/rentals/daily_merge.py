"""Incremental merge of daily crawls into the refined listings table.

Each home retains its earliest card and earliest ``first_seen`` date. Both are minimums, so the
merge is idempotent and independent of the order in which days are processed.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tallyhouse.plans.rentals import listings
from tallyhouse.plans.rentals.listings import CARD_KEY, HOME_COLUMNS, HOME_KEY
from tallyhouse.sources.keyed_table import KeyedTable
from tallyhouse.sources.storage import overwrite_table, create_scratch_dir

SCHEMA = """
    zipcode string, address string, page_id bigint, card_no int, property_type string,
    interior string, city string, district string, area_square_meter bigint, room bigint,
    monthly_price_euro bigint, first_seen date"""


def _deduplicate_homes(cards: DataFrame, *within: str) -> DataFrame:
    """Keep the first card and earliest ``first_seen`` per home and ``within`` group."""
    card_struct = F.struct(*(name for name in HOME_COLUMNS if name not in HOME_KEY))
    return (
        cards.groupBy(*HOME_KEY, *within)
        .agg(
            F.min_by(card_struct, F.struct(*CARD_KEY)).alias("card"),
            F.min("first_seen").alias("first_seen"),
        )
        .select(*HOME_KEY, "card.*", "first_seen", *within)
    )


def merge_batch(table: KeyedTable, homes: DataFrame, label: str) -> None:
    """Upsert a batch with one row per home. Only homes in the batch are read or written."""
    table.upsert(homes, label)


def _get_pending_days(pages: DataFrame, table: KeyedTable) -> dict[str, Row]:
    """Return each unmerged ``day`` and its page ID range, keyed by batch label, oldest first.

    The label includes the day's page count, so late-arriving pages cause the day to be remerged.
    """
    merged_labels = table.labels()
    daily_stats = pages.groupBy("day").agg(
        F.count("*").alias("pages"),
        F.min("page_id").alias("low"),
        F.max("page_id").alias("high"),
    )
    stats_by_label = {
        f"{row.day}-{row.pages}-pages": row for row in sorted(daily_stats.collect())
    }
    return {
        label: row
        for label, row in stats_by_label.items()
        if label not in merged_labels
    }


def _fetch_date_filter_sql(days: Iterable[Row]) -> str:
    """Build a SQL filter for ``days`` from ranges on stored columns to allow predicate pushdown."""
    return " OR ".join(f"""fetched_at >= TIMESTAMP_NTZ '{row.day}'
        AND fetched_at < TIMESTAMP_NTZ '{row.day}' + INTERVAL 1 DAY
        AND page_id BETWEEN {row.low} AND {row.high}""" for row in days)


def merge_new_days(pages: DataFrame, path: str) -> DataFrame:
    """Merge pending ``fetched_at`` days into the table at ``path`` and return the table.

    All pending days are extracted in a single pass over their pages, then merged one at a time.
    """
    spark = pages.sparkSession
    table = KeyedTable(spark, path, SCHEMA, HOME_KEY, combine=_deduplicate_homes)
    pages = pages.withColumn("day", F.to_date("fetched_at"))
    pending_days = _get_pending_days(pages, table)
    if pending_days:
        new_pages = pages.filter(_fetch_date_filter_sql(pending_days.values())).select(
            "page_id", "html", "day"
        )
        cards = listings.extract_cards(new_pages)
        parsed_cards = listings.parse_cards(cards, "day").selectExpr(
            "*", "day AS first_seen"
        )
        batches = overwrite_table(
            _deduplicate_homes(parsed_cards, "day"),
            f"{create_scratch_dir(spark)}/days",
            ["day"],
        )
        for label, row in pending_days.items():
            merge_batch(
                table, batches.filter(batches["day"] == row.day).drop("day"), label
            )
    return table.read()
