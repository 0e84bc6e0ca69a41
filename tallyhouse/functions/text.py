"""Parsers for manually entered text. Malformed input returns null instead of failing the job."""

from collections.abc import Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Strings that represent a missing value in a text field.
PLACEHOLDERS = ("", "null")

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_NON_DIGIT_PATTERN = "[^0-9]+"
_DECIMAL_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"


def null_if_placeholder(
    text: Column, placeholders: Sequence[str] = PLACEHOLDERS
) -> Column:
    """Replace values that exactly match a placeholder with null."""
    return F.when(~text.isin(*placeholders), text)


def null_unless_allowed(text: Column, allowed: Sequence[str]) -> Column:
    """Replace values that are not in ``allowed`` with null."""
    return F.when(text.isin(*allowed), text)


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` removes only plain spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def joined_digits(text: Column, integer_type: str = "bigint") -> Column:
    """Concatenate all ASCII digits into one integer: '€1,750' becomes 1750 and '1h 05' becomes 105.

    Returns null if there are no digits or the value overflows ``integer_type``.
    """
    return F.regexp_replace(text, _NON_DIGIT_PATTERN, "").try_cast(integer_type)


def parse_measurement(text: Column, unit: str) -> Column:
    """Parse a plain decimal with an optional unit: '8.5 km' becomes 8.5, '3,5 km' becomes null."""
    number = F.trim(F.replace(text, F.lit(unit)))
    return F.when(number.rlike(_DECIMAL_PATTERN), number.try_cast("double"))


def split_on_spaces(text: Column, num_parts: int) -> list[Column]:
    """Split text on spaces into ``num_parts`` columns.

    The last column holds the remainder, and missing parts are null.
    """
    parts = F.split(text, " ", num_parts)
    return [F.get(parts, index) for index in range(num_parts)]


def list_tokens(text: Column) -> Column:
    """Split a comma-separated list into trimmed, non-empty tokens. The result is never null."""
    non_null_text = F.coalesce(null_if_placeholder(text), F.lit(""))
    return F.array_remove(F.split(F.trim(non_null_text), " *, *"), "")


def register_sql_functions(spark: SparkSession) -> None:
    """Register the SQL function ``digits_of(text)``, which returns the ASCII digits or ''."""
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION digits_of(text STRING) RETURNS STRING
        RETURN regexp_replace(text, '{_NON_DIGIT_PATTERN}', '')
        """)
