"""Parse CSV text with arbitrary columns, using each file's own header.

Records end in LF or CRLF. A field that starts with a double quote may contain separators, newlines and doubled quotes;
an unclosed quote consumes the rest of the text. The input is a DataFrame with one ``text`` value per file or file
chunk, and its ``labels`` columns are passed through. All parsing runs in the JVM.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from morrowatt.functions.parsing import (
    MISSING_VALUES,
    TIMESTAMP_PATTERN,
    parse_number,
    spelled,
    strict_cast,
    to_utc,
)

_QUOTED_CONTENT_PATTERN = '(?:[^"]++|"")*+'
_BYTE_ORDER_MARK = "\ufeff"


def record_pattern(sep: str, closed: bool = False) -> str:
    """Return a regex for one record, excluding its line terminator. With ``closed``, unclosed quotes do not match."""
    field = _field_pattern(sep, closed)
    return f"{field}(?:{_escape_separator(sep)}{field})*+"


def _field_pattern(sep: str, closed: bool = False) -> str:
    closing_quote = '"' if closed else '"?'
    return rf'(?:"{_QUOTED_CONTENT_PATTERN}{closing_quote}|(?!"))(?:[^{_escape_separator(sep)}\r\n]++|\r(?!\n))*+'


def _escape_separator(sep: str) -> str:
    if len(sep) != 1 or not sep.isascii() or sep in '"\r\n':
        raise ValueError(f"{sep!r} cannot separate fields")
    return rf"\x{ord(sep):02x}"


def exact_text(field: Column) -> Column:
    """Unquote a field, preserving whitespace. An empty field becomes null, or an empty string if it is quoted."""
    quoted, suffix = (
        F.regexp_extract(field, f'(?s)"({_QUOTED_CONTENT_PATTERN})"?(.*)', group)
        for group in (1, 2)
    )
    unquoted = F.concat(F.replace(quoted, F.lit('""'), F.lit('"')), suffix)
    return F.when(field.startswith('"'), unquoted).when(field != "", field)


def tidy_text(field: Column) -> Column:
    """Unquote and trim a field, converting missing-value markers to null."""
    text = F.trim(exact_text(field))
    return F.when(~text.isin(*MISSING_VALUES), text)


@dataclass(frozen=True)
class CsvFiles:
    """CSV parser for the ``text`` column of ``files``. ``record_no`` is 1-based per file and counts empty records."""

    files: DataFrame
    labels: Sequence[str]
    sep: str = ","

    def headers(self) -> DataFrame:
        """Return the files with a ``header`` column: the unquoted, trimmed names from the first record."""
        first_record = F.regexp_extract(
            "text", f"{_BYTE_ORDER_MARK}?({record_pattern(self.sep)})", 1
        )
        names = F.transform(
            self._fields(first_record),
            lambda name: F.coalesce(F.trim(exact_text(name)), F.lit("")),
        )
        return self.files.withColumn("header", names)

    def cells(self) -> DataFrame:
        """Return one row per field for each record whose field count matches its header.

        The output has ``record_no``, ``column_no``, ``column_name`` and ``value_text``, plus ``value_number`` or
        ``value_time`` if the value parses as a number or timestamp. No column name is treated specially.
        """
        records = self._records(self.headers(), "header").where(F.col("fits"))
        fields = records.select(
            *self.labels, "record_no", F.posexplode(F.arrays_zip("header", "fields"))
        )
        text = F.col("value_text")
        return fields.withColumn("value_text", tidy_text(F.col("col.fields"))).select(
            *self.labels,
            "record_no",
            (F.col("pos") + 1).alias("column_no"),
            F.col("col.header").alias("column_name"),
            text,
            parse_number(text).alias("value_number"),
            F.when(spelled(text, TIMESTAMP_PATTERN), to_utc(text)).alias("value_time"),
        )

    def judged_rows(
        self,
        schema: StructType = StructType(),
        optional: Collection[str] = (),
        extract_text: Callable[[Column], Column] = tidy_text,
    ) -> DataFrame:
        """Validate each record, returning its ``record_no`` and a ``row`` struct of ``schema`` columns matched by name.

        Columns in ``optional`` are null if missing from the header. An invalid record also gets its ``record_text``
        and, as ``reason``, the first failed check: ``field_count``, ``no_column``, ``bad_value``, or ``no_value``
        for a column declared NOT NULL. ``column_name`` identifies the failing column.
        """
        names = F.lit(schema.names).cast("array<string>")
        indices = F.transform(
            names, lambda name: F.array_position("header", name).cast("int") - 1
        )
        records = self._records(self.headers().withColumn("places", indices), "places")
        records = records.withColumn(
            "texts",
            F.transform("places", lambda index: extract_text(F.get("fields", index))),
        )

        def error_when(
            reason: str, condition: Column, name: str | None = None
        ) -> Column:
            return F.when(
                condition,
                F.struct(
                    F.lit(reason).alias("reason"),
                    F.lit(name).cast("string").alias("name"),
                ),
            )

        values = []
        errors = [error_when("field_count", ~F.col("fits"))]
        for i, column in enumerate(schema):
            text = F.col("texts")[i]
            values.append(strict_cast(text, column.dataType).alias(column.name))
            if column.name not in optional:
                errors.append(
                    error_when("no_column", F.col("places")[i] < 0, column.name)
                )
            errors.append(
                error_when(
                    "bad_value", text.isNotNull() & values[-1].isNull(), column.name
                )
            )
            if not column.nullable:
                errors.append(error_when("no_value", text.isNull(), column.name))
        return records.withColumn("fault", F.coalesce(*errors)).select(
            *self.labels,
            "record_no",
            *([F.struct(*values).alias("row")] if values else []),
            "fault.reason",
            F.col("fault.name").alias("column_name"),
            F.when(F.col("fault").isNotNull(), F.col("record_text")).alias(
                "record_text"
            ),
        )

    def _fields(self, record: Column) -> Column:
        pattern = F.lit(f"{_escape_separator(self.sep)}({_field_pattern(self.sep)})")
        matched_fields = F.regexp_extract_all(
            F.concat(F.lit(self.sep), record), pattern, 1
        )
        return F.when(record.contains('"'), matched_fields).otherwise(
            F.split(record, _escape_separator(self.sep))
        )

    def _records(self, df: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Split non-empty data records into ``fields``; ``fits`` is true if the field count matches the header."""
        n_skipped = (
            F.col("lines_skipped") if "lines_skipped" in df.columns else F.lit(0)
        )
        df = df.withColumns(
            {"first": n_skipped.cast("long") + 1, "width": F.size("header")}
        )
        pattern = (
            rf"(?:\A{_BYTE_ORDER_MARK})?+(?!\z)({record_pattern(self.sep)})(?:\r?\n)?"
        )
        exploded = F.posexplode(F.regexp_extract_all("text", F.lit(pattern), 1)).alias(
            "position", "record_text"
        )
        records = df.select("*", exploded).where(
            (F.col("position") > 0) & (F.col("record_text") != "")
        )
        metadata = {
            "record_no": F.col("first") + F.col("position"),
            "fits": F.size("fields") == F.col("width"),
        }
        records = records.withColumn(
            "fields", self._fields(F.col("record_text"))
        ).withColumns(metadata)
        # The generator blocks predicate pushdown. A filter pushed below this point would split the record again.
        return records.select(
            F.inline(
                F.array(
                    F.struct(
                        *self.labels,
                        *passthrough_cols,
                        *metadata,
                        "fields",
                        "record_text",
                    )
                )
            )
        )
