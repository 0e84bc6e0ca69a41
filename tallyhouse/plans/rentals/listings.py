"""Extract, parse and deduplicate listings from stored search pages into one typed row per home."""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import joined_digits, split_on_spaces
from tallyhouse.operators.joins import first_per_key
from tallyhouse.operators.records import extract_records

# CSS selectors for a listing card and each of its fields.
CARD_SELECTOR = "section.listing-search-item--for-rent"
CARD_FIELD_SELECTORS = {
    "title": "a.listing-search-item__link--title",
    "zipcode": "div.listing-search-item__sub-title",
    "price": "div.listing-search-item__price",
    "area": "li.illustrated-features__item--surface-area",
    "room": "li.illustrated-features__item--number-of-rooms",
    "interior": "li.illustrated-features__item--interior",
}
UNKNOWN_INTERIOR = "Not Mentioned"

CARD_KEY = ["page_id", "card_no"]
HOME_KEY = ["zipcode", "address"]
HOME_COLUMNS = [
    *HOME_KEY,
    *CARD_KEY,
    "property_type",
    "interior",
    "city",
    "district",
    "area_square_meter",
    "room",
    "monthly_price_euro",
]

RAW_SCHEMA = """
    page_id bigint, card_no int, title string, zipcode string, price string, area string,
    room string, interior string"""
REFINED_SCHEMA = """
    page_id bigint, card_no int, title string, property_type string, interior string,
    address string, zipcode string, city string, district string, area_square_meter bigint,
    room bigint, monthly_price_euro bigint"""

SEARCH_SCHEMA = "town string, page_number int"
_SEARCH_URL_PATTERN = re.compile(r"/apartments/([^/]+)/page-([0-9]{1,9})\Z")


def extract_cards(
    pages: DataFrame, card: str = CARD_SELECTOR, fields: Mapping[str, str] | None = None
) -> DataFrame:
    """Extract the raw text fields of each listing card, preserving the page's other columns.

    ``fields`` overrides individual selectors in ``CARD_FIELD_SELECTORS``.
    """
    cards = extract_records(
        pages, card, {**CARD_FIELD_SELECTORS, **(fields or {})}, number="card_no"
    )
    return cards.fillna({"interior": UNKNOWN_INTERIOR})


def parse_cards(cards: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Split titles like 'Studio Long Lane 8' and subtitles like '1017 AB Town (Old Side)'.

    Also parses the numeric fields. Columns in ``passthrough_cols`` are kept unchanged.
    """
    property_type, address = split_on_spaces(cards["title"], 2)
    zip_digits, zip_letters, city, district = split_on_spaces(cards["zipcode"], 4)
    return cards.select(
        *CARD_KEY,
        "title",
        property_type.alias("property_type"),
        "interior",
        address.alias("address"),
        F.concat(zip_digits, zip_letters).alias("zipcode"),
        city.alias("city"),
        F.translate(district, "()", "").alias("district"),
        joined_digits(cards["area"]).alias("area_square_meter"),
        joined_digits(cards["room"]).alias("room"),
        joined_digits(cards["price"]).alias("monthly_price_euro"),
        *passthrough_cols,
    )


def refine_listings(cards: DataFrame) -> DataFrame:
    """Parse raw cards and deduplicate by ``HOME_KEY``, keeping the first in ``CARD_KEY`` order."""
    return first_per_key(parse_cards(cards), HOME_KEY, CARD_KEY)


def parse_search_url(url: str) -> tuple[str, int]:
    """Return the town and page number of a search URL; raise ``ValueError`` for any other URL."""
    match = _SEARCH_URL_PATTERN.search(url)
    if match is None:
        raise ValueError(f"Not a search page: {url}")
    return match[1], int(match[2])
