"""Date and time arithmetic on timezone-naive timestamps.

``date_trunc`` and ``timestamp_diff`` convert to the session time zone, which shifts timestamps that
fall in a daylight-saving gap. These functions use wall-clock time regardless of the session zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)
_MINUTES_PER_DAY = 24 * 60


def parse_timestamp(text: Column) -> Column:
    """Parse a strict 'yyyy-MM-dd HH:mm:ss' timestamp, returning null for invalid input."""
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def epoch_minutes(timestamp: Column) -> Column:
    """Return the whole minutes since the Unix epoch, ignoring seconds."""
    days = F.unix_date(timestamp.cast("date")).cast("bigint")
    return days * _MINUTES_PER_DAY + F.hour(timestamp) * 60 + F.minute(timestamp)


def minutes_between(start: Column, end: Column) -> Column:
    """Count the minute boundaries crossed: from 10:00:59 to 10:01:00 is 1."""
    return epoch_minutes(end) - epoch_minutes(start)


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its hour."""
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    return midnight + F.make_dt_interval(hours=F.hour(timestamp))


def weekday_name(timestamp: Column) -> Column:
    """Return the full English weekday name, such as 'Monday'."""
    return F.date_format(timestamp.cast("date"), "EEEE")


def week_number(date: Column, first_day: int) -> Column:
    """Return the week of the year, starting at 1 on 1 January.

    The number increments on each subsequent ``first_day``, given as 1 (Monday) to 7 (Sunday).
    Unlike ISO weeks, a week never spans two years.
    """
    if not 1 <= first_day <= 7:
        raise ValueError(
            f"first_day must be from 1 (Monday) to 7 (Sunday), not {first_day}"
        )
    days_before_new_year = F.pmod(
        F.weekday(F.trunc(date, "year")) - (first_day - 1), F.lit(7)
    )
    return F.ceil((F.dayofyear(date) + days_before_new_year) / 7).cast("int")
