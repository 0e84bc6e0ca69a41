"""Parse coordinates from geocoder responses and map them to Web Mercator tiles."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Northern and southern latitude limit of web maps.
MAX_MAP_LATITUDE = 85

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_CANDIDATE_SCHEMA = "geometry struct<location: struct<lat: variant, lng: variant>>"
_END_SENTINEL = "end of the geocoder reply"


def parse_geocoder_response(response: Column) -> Column:
    """Parse a response that starts like a JSON array of objects, for ``extract_first_location``.

    Spark's JSON parser stops after the first value and ignores trailing content. Wrapping the
    response in an outer array that ends with a sentinel forces it to parse the entire response.
    """
    wrapped = F.concat(F.lit("["), response, F.lit(f',["{_END_SENTINEL}"]]'))
    parsed = F.from_json(wrapped, "array<array<string>>", _STRICT_JSON_OPTIONS)
    return F.when(response.rlike(r"\A\s*\[\s*\{"), parsed)


def extract_first_location(parsed: Column) -> Column:
    """Return the first candidate's ``lat`` and ``lng`` variants if the entire response is valid."""
    is_complete = F.get(F.get(parsed, 1), 0) == _END_SENTINEL
    candidate = F.when(is_complete, F.get(F.get(parsed, 0), 0))
    return F.from_json(candidate, _CANDIDATE_SCHEMA, _STRICT_JSON_OPTIONS)["geometry"][
        "location"
    ]


def parse_json_number(value: Column) -> Column:
    """Cast a numeric variant to double, returning null for booleans and strings such as "44.3"."""
    is_number = ~F.schema_of_variant(value).isin("STRING", "BOOLEAN")
    return F.when(is_number, value.try_cast("double"))


def is_within_map_bounds(lat: Column, lng: Column) -> Column:
    """Check whether a point is within web map bounds."""
    return (
        lat.between(-MAX_MAP_LATITUDE, MAX_MAP_LATITUDE) & (lng >= -180) & (lng < 180)
    )


def tile_x(lng: Column, zoom: int) -> Column:
    """Return the x index of the Web Mercator tile containing a longitude."""
    return F.floor((lng + 180) * 2**zoom / 360)


def tile_y(lat: Column, zoom: int) -> Column:
    """Return the y index of the Web Mercator tile containing a latitude."""
    return F.floor((1 - F.asinh(F.tan(F.radians(lat))) / math.pi) * 2**zoom / 2)
