"""Field parsers for supplier files. Invalid input returns null."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    FloatType,
    TimestampNTZType,
    TimestampType,
)

from morrowatt.functions import ColumnOrName, as_column

# Formats used by suppliers. Spark's casts accept many more, which would hide malformed records.
DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = "([01][0-9]|2[0-3]):[0-5][0-9]"
UTC_OFFSET_PATTERN = "(Z|[+-][0-9]{2}:[0-9]{2})"
TIMESTAMP_PATTERN = f"{DATE_PATTERN} {TIME_PATTERN}:[0-5][0-9]{UTC_OFFSET_PATTERN}?"
NUMBER_PATTERN = r"-?[0-9]+(\.[0-9]+)?"
MISSING_VALUES = ("", "NA", "NaN")

# Formats exported by other tools, which vary more than the supplier formats.
_FLOAT_PATTERN = (
    r"[+-]?(([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?|(?i:nan|inf|infinity))"
)
_LENIENT_TIMESTAMP_PATTERN = (
    rf"{DATE_PATTERN}([ T][0-9]{{1,2}}:[0-9]{{2}}(:[0-9]{{2}}.*)?)?"
)
_STRICT_CAST_PATTERNS = {
    FloatType(): _FLOAT_PATTERN,
    DoubleType(): _FLOAT_PATTERN,
    DateType(): rf"{DATE_PATTERN}([ T]00:00(:00(\.0+)?)?{UTC_OFFSET_PATTERN}?)?",
    TimestampType(): _LENIENT_TIMESTAMP_PATTERN,
    TimestampNTZType(): _LENIENT_TIMESTAMP_PATTERN,
}
_TIMEZONE_SUFFIX_PATTERN = r":[0-9.]++\s*+[A-Za-z+-]"


def spelled(col: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire string matches ``pattern``."""
    return as_column(col).rlike(rf"\A(?:{pattern})\z")


def split_fields(line: ColumnOrName, sep: str) -> Column:
    """Split an unquoted line on ``sep`` and trim spaces from each field."""
    return F.transform(F.split(line, re.escape(sep)), lambda field: F.trim(field))


def is_number_or_missing(col: ColumnOrName) -> Column:
    return spelled(col, NUMBER_PATTERN) | as_column(col).isin(*MISSING_VALUES)


def parse_number(col: ColumnOrName) -> Column:
    return F.when(spelled(col, NUMBER_PATTERN), as_column(col).try_cast("double"))


def parse_date(col: ColumnOrName) -> Column:
    return F.when(spelled(col, DATE_PATTERN), as_column(col).try_cast("date"))


def to_utc(col: ColumnOrName) -> Column:
    """Convert a string or timezone-naive timestamp to a UTC timestamp.

    Accepts time zones such as ``+01:00``, ``+0100``, ``+01`` or ``Europe/Paris``. Assumes UTC if none is given.
    """
    text = as_column(col).cast("string")
    utc_text = F.concat(text.try_cast("timestamp_ntz").cast("string"), F.lit("Z"))
    return (
        F.when(text.rlike(_TIMEZONE_SUFFIX_PATTERN), text)
        .otherwise(utc_text)
        .try_cast("timestamp")
    )


def strict_cast(col: ColumnOrName, data_type: DataType) -> Column:
    """Cast a string to ``data_type``, returning null unless the entire string is valid. Padding is allowed.

    Spark's built-in casts complete or truncate their input: they parse ``12f`` as 12, ``2017-12`` as the first
    of that month, and ``2017-12-25 to 26`` as a single date.
    """
    value = (
        to_utc(F.trim(col))
        if data_type == TimestampType()
        else as_column(col).try_cast(data_type)
    )
    if data_type not in _STRICT_CAST_PATTERNS:
        return value
    return F.when(
        spelled(col, rf"\s*+(?:{_STRICT_CAST_PATTERNS[data_type]})\s*"), value
    )


def parse_timestamp(
    date: ColumnOrName, time: ColumnOrName | None = None, fmt: str | None = None
) -> Column:
    """Parse date and optional time strings into a UTC timestamp, using ISO format or the Spark pattern ``fmt``."""
    text = as_column(date) if time is None else F.concat(date, F.lit(" "), time)
    if fmt is None:
        return to_utc(text)
    return F.try_to_timestamp(F.concat(text, F.lit(" Z")), F.lit(f"{fmt} X"))
