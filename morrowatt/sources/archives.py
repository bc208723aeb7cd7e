"""Extraction of plain and password-protected zip archives.

Archives are not splittable, so parallelism depends on their number. The password is passed in the task
closure, never as a column or literal, which keeps it out of query plans, logs and outputs.
"""

import io
import lzma
import os
import re
import struct
import zipfile
import zlib
from collections import deque
from collections.abc import Iterator
from typing import IO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

PASSWORD_ENV_VAR = "MORROWATT_ARCHIVE_PASSWORD"
CHUNK_BYTES = 4 << 20

# Exceptions that zipfile raises for a truncated or corrupt archive, a wrong password or unsupported compression.
_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    IndexError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def _encode_password(password: str | None) -> bytes | None:
    password = password or os.environ.get(PASSWORD_ENV_VAR)
    return password.encode() if password else None


def _read_complete_records(
    stream: IO[bytes], chunk_bytes: int, record_regex: re.Pattern | None
) -> tuple[bytes, int]:
    """Read ``chunk_bytes`` bytes, then up to the next record boundary. Return the data and its terminated record count."""
    data = stream.read(chunk_bytes) + stream.readline()
    if record_regex is None or b'"' not in data:
        return data, data.count(b"\n")
    buffer = io.BytesIO(data)
    lines = []
    n_records = 0
    in_quotes = False
    while line := buffer.readline() or in_quotes and stream.readline():
        lines.append(line)
        in_quotes = not record_regex.fullmatch(b'"' * in_quotes + line)
        n_records += not in_quotes
    return b"".join(lines), n_records


def _iter_chunks(
    archive: zipfile.ZipFile,
    member: str,
    password: bytes | None,
    chunk_bytes: int,
    record_regex: re.Pattern | None,
) -> Iterator[tuple[int, bytes]]:
    """Yield each chunk's record offset and data: the header followed by about ``chunk_bytes`` of complete records."""
    with archive.open(member, pwd=password) as stream:
        (header, _), n_skipped = _read_complete_records(stream, 0, record_regex), 0
        while True:
            data, n_records = _read_complete_records(stream, chunk_bytes, record_regex)
            yield n_skipped, header + data
            n_skipped += n_records
            if not stream.peek(1):
                return


def _extract(
    payload: bytes | None,
    member: str,
    password: bytes | None,
    chunk_bytes: int,
    record_regex: re.Pattern | None,
) -> Iterator[tuple]:
    """Yield ``(status, encrypted, lines_skipped, text)`` for each chunk, or once if extraction fails."""
    if payload is None:
        yield "no_payload", None, 0, None
        return
    try:
        archive = zipfile.ZipFile(io.BytesIO(payload))
        encrypted = bool(archive.getinfo(member).flag_bits & 1)
        # Corruption is only detected by the checksum at the end, so read the whole member before yielding any chunk.
        (last_chunk,) = deque(
            _iter_chunks(archive, member, password, chunk_bytes, record_regex), maxlen=1
        )
    except KeyError:
        yield "no_member", None, 0, None
    except _ARCHIVE_ERRORS:
        yield "unreadable", None, 0, None
    else:
        for n_skipped, data in (
            _iter_chunks(archive, member, password, chunk_bytes, record_regex)
            if last_chunk[0]
            else [last_chunk]
        ):
            yield "ok", encrypted, n_skipped, data.decode(errors="replace")


def unzip_member(
    archives: DataFrame,
    member: str,
    password: str | None = None,
    chunk_bytes: int = CHUNK_BYTES,
    record_pattern: str | None = None,
) -> DataFrame:
    """Replace ``payload`` with ``status``, ``encrypted``, ``lines_skipped`` and the UTF-8 ``text`` of ``member``.

    A large member is split into several rows, each holding the header and about ``chunk_bytes`` of complete lines.
    ``lines_skipped`` is the chunk's line offset after the header, and is 0 in exactly one row per archive. If quoted
    fields can contain newlines, pass a ``record_pattern`` matching a complete record to split and count by record.

    ``status`` is ``ok``, ``no_payload``, ``unreadable`` or ``no_member``, so a bad archive never fails the
    job. ``password`` defaults to the value of the environment variable named by :data:`PASSWORD_ENV_VAR`.
    """
    password_bytes = _encode_password(password)
    record_regex = record_pattern and re.compile(
        rf"{record_pattern}(?:\r?\n)?".encode()
    )
    chunk_schema = StructType.fromDDL(
        "status string, encrypted boolean, lines_skipped int, text string"
    )
    arrow_schema = to_arrow_schema(chunk_schema)

    def unzip_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            metadata = batch.drop_columns("payload")
            for row_index, payload in enumerate(batch["payload"]):
                for chunk in _extract(
                    payload.as_py(), member, password_bytes, chunk_bytes, record_regex
                ):
                    result = metadata.slice(row_index, 1)
                    for field, value in zip(arrow_schema, chunk):
                        result = result.append_column(
                            field, pa.array([value], field.type)
                        )
                    yield result

    return archives.mapInArrow(
        unzip_batches, StructType([*archives.drop("payload").schema, *chunk_schema])
    )
