from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from morrowatt.functions import errors, numbers, parsing, temperature, times
from tests.support import create_df, collect_sorted_rows


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


@pytest.fixture
def apply(spark):
    """Return a helper that applies a column function to values and collects the results in input order."""

    def apply_column_function(column_fn, data_type, values):
        df = create_df(spark, list(enumerate(values)), f"place int, x {data_type}")
        return [
            result
            for _, result in collect_sorted_rows(
                df.select("place", column_fn("x").alias("result"))
            )
        ]

    return apply_column_function


def test_to_datetime_defaults_to_utc():
    equivalent_inputs = [
        "2017-12-01",
        "2017-12-01 01:00+01:00",
        date(2017, 12, 1),
        datetime(2017, 12, 1),
    ]
    assert set(map(times.to_datetime, equivalent_inputs)) == {utc("2017-12-01")}


def test_to_utc_converts_offsets_and_treats_naive_timestamps_as_utc(apply):
    texts = [
        "2014-01-08 01:00:00+01:00",
        "2014-01-08 00:00:00Z",
        "2014-01-08 00:00",
        "2014-01-08",
        "soon",
        None,
    ]
    assert apply(parsing.to_utc, "string", texts) == [utc("2014-01-08")] * 4 + [
        None,
        None,
    ]
    # This local time falls in a DST gap in the session time zone.
    ntz_results = apply(
        lambda x: parsing.to_utc(F.to_timestamp_ntz(x)),
        "string",
        ["2017-03-12 02:30:00"],
    )
    assert ntz_results == [utc("2017-03-12 02:30")]


def test_parse_timestamp_accepts_date_and_time_parts_or_custom_format(apply):
    parsed_from_parts = apply(
        lambda x: parsing.parse_timestamp(F.lit("2017-05-04"), x),
        "string",
        ["13:30", None],
    )
    assert parsed_from_parts == [utc("2017-05-04 13:30"), None]
    parsed_with_format = apply(
        lambda x: parsing.parse_timestamp(x, fmt="yyyy-MM-dd_HH:mm"),
        "string",
        ["2016-12-20_14:00", "x"],
    )
    assert parsed_with_format == [utc("2016-12-20 14:00"), None]


def test_parse_number_accepts_only_plain_decimals(apply):
    texts = ["-12.5", "007", "1e3", "+1", "1.", "NaN", "Infinity", "1d", "5\n", "٣"]
    assert apply(parsing.parse_number, "string", texts) == [-12.5, 7.0] + [None] * 8


def test_round_to_day_rounds_half_to_even(apply):
    timestamps = [
        "2017-05-01 12:00",
        "2017-05-02 12:00",
        "2017-05-02 12:00:00.000001",
        "2017-05-01 11:59:59",
    ]
    days = apply(times.round_to_day, "timestamp", map(utc, timestamps))
    assert days == [
        utc("2017-05-02"),
        utc("2017-05-02"),
        utc("2017-05-03"),
        utc("2017-05-01"),
    ]


def test_calendar_fields_use_utc(apply):
    timestamps = [
        utc("2016-12-31 23:59:59"),
        utc("2017-01-02 00:00"),
        utc("1969-12-31 23:30"),
    ]
    assert apply(times.day_of_year, "timestamp", timestamps) == [366, 2, 365]
    assert apply(times.weekday_of, "timestamp", timestamps) == [5, 0, 2]
    assert apply(times.workday_flag, "timestamp", timestamps) == [0, 1, 1]
    assert apply(times.hour_of, "timestamp", timestamps) == [23, 0, 23]
    assert apply(times.format_day, "timestamp", timestamps) == [
        "2016-12-31",
        "2017-01-02",
        "1969-12-31",
    ]
    months = [datetime(2017, month, 1, tzinfo=UTC) for month in range(1, 13)]
    assert apply(times.season_code, "timestamp", months) == [
        1,
        1,
        2,
        2,
        2,
        3,
        3,
        3,
        4,
        4,
        4,
        1,
    ]


def test_shift_days_adds_24_hours_across_dst_transition(apply):
    assert apply(
        lambda x: times.shift_days(x, 1), "timestamp", [utc("2017-03-11 12:00")]
    ) == [utc("2017-03-12 12:00")]


def test_temperature_functions_propagate_nulls(apply):
    values = [10.0, 16.0, 20.0, None]
    assert apply(temperature.heating_degrees, "double", values) == [5, 0, 0, None]
    assert apply(temperature.cooling_degrees, "double", values) == [0, 0, 2, None]
    assert apply(temperature.cap_temperature, "double", values) == [10, 15, 15, None]


def test_is_finite_is_false_for_null_nan_and_infinity(apply):
    values = [0.0, -1e308, None, float("nan"), float("inf"), float("-inf")]
    assert apply(numbers.is_finite, "double", values) == [
        True,
        True,
        False,
        False,
        False,
        False,
    ]


def test_relative_error_is_positive_and_undefined_at_zero(apply):
    assert apply(
        lambda y: errors.relative_error(y, F.lit(50.0)), "double", [100.0, -100.0, 0.0]
    ) == [0.5, 1.5, None]


def test_correlation_uses_complete_pairs_and_is_null_for_constants(spark):
    rows = [
        (1, 1.0, 2.0),
        (1, 2.0, 1.0),
        (1, 9.0, None),
        (2, 0.1, 1.0),
        (2, 0.1, 2.0),
        (2, 0.1, 4.0),
        (2, 5.0, None),
    ]
    df = create_df(spark, rows, "k int, a double, b double")
    assert collect_sorted_rows(
        df.groupBy("k").agg(numbers.correlation("a", "b").alias("r"))
    ) == [(1, pytest.approx(-1)), (2, None)]
