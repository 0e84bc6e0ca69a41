"""Geocode listings from stored geocoder responses and build map markers and clusters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import geo
from tallyhouse.operators.joins import join_lookup
from tallyhouse.plans.rentals.listings import CARD_KEY, REFINED_SCHEMA

GEOCODED_SCHEMA = f"{REFINED_SCHEMA}, lat double, lng double"
MARKER_SCHEMA = "page_id bigint, card_no int, lat double, lng double, popup string"

HAS_LOCATION_SQL = "lat IS NOT NULL AND lng IS NOT NULL"


def parse_reply_coordinates(responses: DataFrame) -> DataFrame:
    """Extract ``lat`` and ``lng`` from each response's top match; missing values are null."""
    parsed = responses.withColumn(
        "parsed", geo.parse_geocoder_response(responses["reply"])
    )
    return parsed.withColumn(
        "location", geo.extract_first_location(parsed["parsed"])
    ).select(
        "reply_id",
        "zipcode",
        *(
            geo.parse_json_number(F.col(f"location.{name}")).alias(name)
            for name in ("lat", "lng")
        ),
    )


def resolve_postcode_coordinates(responses: DataFrame) -> DataFrame:
    """Return one row per postcode, using its earliest response that has both coordinates.

    Unusable responses get a null sort key instead of being filtered out: Spark would push the
    filter below the parsing step and reparse every response for each coordinate.
    """
    sort_key = f"if({HAS_LOCATION_SQL}, reply_id, null)"
    agg_exprs = [
        F.expr(f"min_by({name}, {sort_key}) AS {name}") for name in ("lat", "lng")
    ]
    return parse_reply_coordinates(responses).groupBy("zipcode").agg(*agg_exprs)


def geocode_listings(listings: DataFrame, responses: DataFrame) -> DataFrame:
    """Join postcode coordinates to materialized listings; null if no usable response exists."""
    geocoded = join_lookup(
        listings, resolve_postcode_coordinates(responses), ["zipcode"]
    )
    return geocoded.select(*listings.columns, "lat", "lng")


def markers(geocoded: DataFrame) -> DataFrame:
    """Build a marker for each listing with coordinates, with a popup showing price and rooms."""
    popup_expr = (
        "concat_ws('', 'Price: ', monthly_price_euro, '<br>Room: ', room) AS popup"
    )
    return geocoded.filter(HAS_LOCATION_SQL).selectExpr(
        *CARD_KEY, "lat", "lng", popup_expr
    )


def cluster_markers(points: DataFrame, min_zoom: int, max_zoom: int) -> DataFrame:
    """Compute the point count and centroid of each non-empty web map tile at every zoom level.

    Points are aggregated once, at ``max_zoom``. Parent tiles are found by halving the tile
    coordinates, so lower zoom levels only roll up those partial aggregates.
    """
    lat, lng = points["lat"], points["lng"]
    max_zoom_tiles = (
        points.filter(geo.is_within_map_bounds(lat, lng))
        .groupBy(
            geo.tile_x(lng, max_zoom).alias("x"), geo.tile_y(lat, max_zoom).alias("y")
        )
        .agg(
            F.expr("count(*) AS points"),
            F.expr("sum(lat) AS lats"),
            F.expr("sum(lng) AS lngs"),
        )
    )
    return (
        max_zoom_tiles.selectExpr(
            "*", f"explode(sequence({min_zoom}, {max_zoom})) AS zoom"
        )
        .groupBy(
            "zoom",
            F.expr(f"shiftright(x, {max_zoom} - zoom) AS tile_x"),
            F.expr(f"shiftright(y, {max_zoom} - zoom) AS tile_y"),
        )
        .agg(
            F.expr("sum(points) AS markers"),
            F.expr("sum(lats) / sum(points) AS lat"),
            F.expr("sum(lngs) / sum(points) AS lng"),
        )
    )
