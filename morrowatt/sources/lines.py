"""Line-level parsing and validation of raw text files, which arrive as one table row per file.

A validated line has its file's metadata columns, ``line_no``, the parsed values and a rejection ``reason``, which
is null if the line is accepted. Only rejected lines keep their ``line_text``. All parsing runs in the JVM.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from morrowatt.functions.parsing import (
    TIME_PATTERN,
    DATE_PATTERN,
    TIMESTAMP_PATTERN,
    is_number_or_missing,
    parse_timestamp,
    spelled,
    split_fields,
    to_utc,
)


def file_key(files: DataFrame) -> list[str]:
    """Return the columns that identify a file. File IDs may be unique only within a zone."""
    return [name for name in ("file_id", "zone_id") if name in files.columns]


def deduplicate_files(files: DataFrame) -> DataFrame:
    """Deduplicate by file key. Duplicates are dropped before the shuffle, which also distributes files across tasks."""
    return files.dropDuplicates(file_key(files))


def extract_data_lines(
    files: DataFrame, text: Column, metadata_cols: Sequence[str]
) -> DataFrame:
    """Return the non-empty lines after the header. ``line_no`` is 1-based and counts all lines, across chunks."""
    first_line_no = (
        F.col("lines_skipped") + 1 if "lines_skipped" in files.columns else F.lit(1)
    )
    exploded_lines = F.posexplode(F.split(text, "\r?\n")).alias("position", "line_text")
    lines = files.select(*metadata_cols, first_line_no.alias("first"), exploded_lines)
    return lines.where((F.col("position") > 0) & (F.col("line_text") != "")).select(
        *metadata_cols,
        (F.col("first") + F.col("position")).alias("line_no"),
        "line_text"
    )


def with_rejection_reason(
    lines: DataFrame,
    n_fields: Column | int,
    numbers_valid: Column,
    keep_cols: Sequence[str],
) -> DataFrame:
    """Validate lines that have ``fields`` and a parsed ``ds``, setting ``reason`` to the first failed check."""
    reason = (
        F.when(F.size("fields") != n_fields, "field_count")
        .when(F.col("ds").isNull(), "bad_time")
        .when(~numbers_valid, "bad_number")
    )
    validated = lines.withColumn("reason", reason)
    validated = validated.withColumn(
        "line_text", F.when(F.col("reason").isNotNull(), F.col("line_text"))
    )
    # The generator blocks predicate pushdown. A pushed-down filter would re-parse the line for every column reference.
    return validated.select(
        F.inline(F.array(F.struct(*keep_cols, "line_no", "ds", "reason", "line_text")))
    )


@dataclass(frozen=True)
class WideFormat:
    """A line format with a timestamp and many values. The timestamp is one field, or separate date and time fields.

    Value columns are those whose names match ``name_pattern``, and ``meaning`` parses each of those names.
    """

    sep: str
    time_fields: int
    name_pattern: str
    meaning: Callable[[Column], Column]

    def header(self, text: Column) -> Column:
        return split_fields(F.get(F.split(text, "\r?\n", 2), 0), self.sep)

    def value_columns(self, text: Column) -> Column:
        """Return an array with a ``(position, meaning)`` struct for each value column."""

        def parse_header_field(name: Column, position: Column) -> Column:
            is_value_column = (position >= self.time_fields) & spelled(
                name, self.name_pattern
            )
            return F.when(
                is_value_column,
                F.struct(
                    position.alias("position"), self.meaning(name).alias("meaning")
                ),
            )

        return F.array_compact(F.transform(self.header(text), parse_header_field))

    def time(self, fields: Column) -> Column:
        first, second = F.get(fields, 0), F.get(fields, 1)
        if self.time_fields == 1:
            return F.when(spelled(first, TIMESTAMP_PATTERN), to_utc(first))
        return F.when(
            spelled(first, DATE_PATTERN) & spelled(second, TIME_PATTERN),
            parse_timestamp(first, second),
        )


def validate_wide_lines(
    files: DataFrame, text: Column, layout: WideFormat
) -> DataFrame:
    """Validate wide-format lines against their file's header, which is parsed once per file.

    Value columns must hold numbers or missing values, and are returned in ``cells`` with their raw ``text``.
    Other columns are ignored.
    """
    key_cols = file_key(files)
    with_header = files.withColumns(
        {"n_fields": F.size(layout.header(text)), "columns": layout.value_columns(text)}
    )
    cells = F.transform(
        "columns",
        lambda column: column.withField("text", F.get("fields", column.position)),
    )
    lines = (
        extract_data_lines(with_header, text, [*key_cols, "n_fields", "columns"])
        .withColumn("fields", split_fields("line_text", layout.sep))
        .withColumns({"ds": layout.time(F.col("fields")), "cells": cells})
    )
    numbers_valid = F.forall("cells", lambda cell: is_number_or_missing(cell.text))
    return with_rejection_reason(
        lines, F.col("n_fields"), numbers_valid, [*key_cols, "cells"]
    )


def filter_accepted(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("reason").isNull())


def rejected(
    validated: DataFrame, metadata_cols: Sequence[str] = ("file_id",)
) -> DataFrame:
    """Return the location, reason and raw text of each rejected line, so the data provider can fix it."""
    return validated.where(F.col("reason").isNotNull()).select(
        *metadata_cols, "line_no", "reason", "line_text"
    )
