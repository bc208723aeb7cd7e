"""Tests for strict casting of strings. All malformed values are synthetic."""

import math
from datetime import date

import pytest
from pyspark.sql.types import DataType

from morrowatt.functions.parsing import strict_cast
from morrowatt.session import setting
from tests.support import timestamp_at, create_df, collect_sorted_rows

DATE_STRINGS = [
    "2017-11-27",
    " 2017-11-27 ",
    "2017-11-27 00:00:00",
    "2017-11-27T00:00:00.000+01:00",
]
NOON_STRINGS = [
    "12:00",
    "12:00:00.000",
    "12:00:00Z",
    "13:00:00+01:00",
    "13:00:00+0100",
    "07:00:00-05",
    "13:00:00 Europe/Oslo",
]
VALID_VALUES = {
    "double": {
        "7": 7,
        " +.5 ": 0.5,
        "5.": 5,
        "-1.0E-3": -0.001,
        "-Infinity": -math.inf,
    },
    "bigint": {"007": 7, " -3 ": -3},
    "date": dict.fromkeys(DATE_STRINGS, date(2017, 11, 27)),
    "timestamp": {
        "2017-11-27": timestamp_at(0),
        "2017-11-27T12:00:00": timestamp_at(12),
    }
    | {f"2017-11-27 {t}": timestamp_at(12) for t in NOON_STRINGS},
    "string": {" 12f ": " 12f "},
}
MALFORMED_VALUES = {
    "double": ["", ".", "1e", "12f", "1D", "0x1p3", "1,5", "1 2", "9" * 50_000 + "x"],
    "bigint": ["7.5", "7L", "9" * 20],
    "date": [
        "2017",
        "2017-11",
        "2017-11-2",
        "2017-11-31",
        "2017-11-27 to 28",
        "2017-11-27 23:00:00",
    ],
    "timestamp": [
        "2017",
        "12:00:00Z",
        "2017-11-27 1",
        "2017-11-27 12:3",
        "2017-11-27 25:00",
        "2017-11-27 01:00:00 pm",
    ],
    "string": [],
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("kind", VALID_VALUES)
def test_strict_cast_accepts_only_well_formed_values(spark, kind, ansi):
    expected = VALID_VALUES[kind] | dict.fromkeys([*MALFORMED_VALUES[kind], None])
    input_df = create_df(spark, [(text,) for text in expected], "text string")
    with setting(spark, "spark.sql.ansi.enabled", ansi):
        assert (
            dict(
                collect_sorted_rows(
                    input_df.select("text", strict_cast("text", DataType.fromDDL(kind)))
                )
            )
            == expected
        )
