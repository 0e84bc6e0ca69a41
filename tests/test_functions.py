"""Edge-case tests for column functions."""

import datetime as dt
import json

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.functions import dates, numbers, text
from tallyhouse.plans.rentals.locations import parse_reply_coordinates
from tallyhouse.sources.tables import create_literal_df
from tests.support import collect_rows


def apply(spark, function, values, data_type="string"):
    df = create_literal_df(spark, [(value,) for value in values], f"value {data_type}")
    return [result for (result,) in collect_rows(df.select(function(df["value"])))]


def assert_function_outputs(spark, function, cases, data_type="string"):
    assert dict(zip(cases, apply(spark, function, cases, data_type))) == cases


def test_parse_measurement_accepts_only_plain_decimals(spark):
    valid_cases = {"7km": 7.0, "8.5 km": 8.5, "9": 9.0, " -1.25km ": -1.25}
    invalid_cases = dict.fromkeys(
        ["null", "", None, "3,5 km", "7 KM", "NaN", "1d", "1e3", ".5", "5.", "5\n"]
    )
    assert_function_outputs(
        spark,
        lambda value: text.parse_measurement(value, "km"),
        valid_cases | invalid_cases,
    )


def test_joined_digits(spark):
    cases = {
        "18 mins": 18,
        "€1,750 per month": 1750,
        "75 m²": 75,
        "12.5": 125,
        "none": None,
    }
    assert_function_outputs(
        spark, text.joined_digits, cases | {"9" * 19: None, "0" * 30 + "7": 7}
    )


def test_list_tokens(spark):
    cases = {
        "2, 5": ["2", "5"],
        " 1 ,,1 0, ": ["1", "1 0"],
        "null": [],
        "": [],
        None: [],
    }
    assert_function_outputs(spark, text.list_tokens, cases)


def test_strip_removes_only_leading_and_trailing_unicode_whitespace(spark):
    assert_function_outputs(
        spark,
        text.strip,
        {"\xa0\n a\xa0 b\u3000\t": "a\xa0 b", "\u200bx": "\u200bx", " ": ""},
    )


def test_split_on_spaces_keeps_remainder_in_last_part(spark):
    cases = {
        "a b c d": ["a", "b", "c d"],
        "a  b": ["a", "", "b"],
        "a": ["a", None, None],
    }
    assert_function_outputs(
        spark, lambda value: F.array(*text.split_on_spaces(value, 3)), cases
    )


def test_digit_extraction_is_callable_from_sql(spark):
    text.register_sql_functions(spark)
    text.register_sql_functions(spark)
    result_df = spark.sql(
        "SELECT digits_of('1h 05') a, digits_of('none') b, digits_of(NULL) c"
    )
    assert collect_rows(result_df) == [("105", "", None)]


@pytest.mark.parametrize(
    ("values", "mean"), [([3, 4], 3), ([-3, -4, None], -3), ([None], None)]
)
def test_truncated_mean_rounds_toward_zero(spark, values, mean):
    assert apply(spark, numbers.truncated_mean, values, "int") == [mean]


def test_minutes_between_counts_boundaries_regardless_of_session_time_zone(spark):
    start = F.lit("2021-03-14 01:59:59").cast("timestamp_ntz")
    cases = {
        dt.datetime(2021, 3, 14, 2, 0): 1,
        dt.datetime(2021, 3, 14, 3, 0, 59): 61,
        dt.datetime(2021, 3, 14, 1, 58, 59): -1,
    }
    assert_function_outputs(
        spark, lambda end: dates.minutes_between(start, end), cases, "timestamp_ntz"
    )


@pytest.mark.parametrize("first_day", range(1, 8))
def test_week_number_matches_iterative_reference(spark, first_day):
    expected_weeks, week = {}, 0
    for offset in range(8 * 366):
        day = dt.date(2016, 1, 1) + dt.timedelta(offset)
        week = (
            1
            if (day.month, day.day) == (1, 1)
            else week + (day.isoweekday() == first_day)
        )
        expected_weeks[day] = week
    assert_function_outputs(
        spark, lambda value: dates.week_number(value, first_day), expected_weeks, "date"
    )


def test_week_number_rejects_invalid_first_day(spark):
    with pytest.raises(ValueError, match="first_day"):
        dates.week_number(F.current_date(), 0)


_json_numbers = st.integers(-200, 200) | st.floats(-200, 200)
_json_scalars = (
    st.none() | st.booleans() | _json_numbers | st.text('1.a"\\', max_size=3)
)
_json_values = st.one_of(
    _json_scalars, st.lists(_json_scalars, max_size=2), st.just({"lat": 1})
)
_locations = st.fixed_dictionaries(
    {}, optional=dict.fromkeys(["lat", "lng", "Lat"], _json_values)
)
_candidates = st.fixed_dictionaries(
    {
        "geometry": st.fixed_dictionaries(
            {"bounds": _locations, "location": _locations | _json_values}
        )
    }
)
_geocode_responses = st.builds(
    lambda value, indent, truncate_at, suffix: json.dumps(value, indent=indent)[
        :truncate_at
    ]
    + suffix,
    st.one_of(
        st.lists(_candidates, max_size=1),
        st.lists(_candidates | _json_values, max_size=3),
        _candidates,
    ),
    st.sampled_from([None, 1]),
    st.sampled_from([None, None, None, -1, 30]),
    st.sampled_from(["", "", "", " ", "]", ",[]", "x", "]]"]),
)


def _parse_coordinate(response, key):
    try:
        candidates = json.loads(response)
        value = candidates[0]["geometry"]["location"][key]
    except (ValueError, LookupError, TypeError):
        return None
    return float(value) if type(value) in (int, float) else None


@given(st.lists(_geocode_responses, min_size=60, max_size=100))
def test_parse_reply_coordinates_matches_strict_json_parser(spark, responses):
    rows = [(i, "", response) for i, response in enumerate(responses)]
    result_df = parse_reply_coordinates(
        create_literal_df(spark, rows, "reply_id int, zipcode string, reply string")
    )
    expected = [
        (_parse_coordinate(response, "lat"), _parse_coordinate(response, "lng"))
        for response in responses
    ]
    assert dict(zip(responses, collect_rows(result_df.select("lat", "lng")))) == dict(
        zip(responses, expected)
    )
