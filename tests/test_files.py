"""Tests for file readers and writers. All file contents and passwords are synthetic."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from morrowatt.sources.archives import unzip_member
from morrowatt.sources.delimited import read_delimited
from morrowatt.sources.lines import extract_data_lines
from morrowatt.sources.sinks import write_dataset
from tests.sample import make_encrypted_zip, make_zip
from tests.support import timestamp_at, create_df, collect_sorted_rows


@pytest.mark.parametrize("fmt", ["csv", "parquet"])
def test_edge_case_values_round_trip(spark, tmp_path, fmt):
    schema = "ds timestamp, y double, holiday string"
    names = [
        None,
        "",
        " padded ",
        'Millers, "Weavers"',
        "Fête",
        "two\nlines",
        "back\\slash",
        "#hash",
    ]
    rows = [
        (timestamp_at(0) + timedelta(microseconds=n), None if n == 1 else n / 3, name)
        for n, name in enumerate(names)
    ]
    df = create_df(spark, rows, schema)
    path = str(tmp_path / "table")
    write_dataset(df, path, fmt)
    reloaded_df = (
        read_delimited(spark, path, schema, multiLine=True)
        if fmt == "csv"
        else spark.read.parquet(path)
    )
    assert collect_sorted_rows(reloaded_df) == rows
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_dataset(df, path, fmt)


def test_read_delimited_fails_on_malformed_record(spark, tmp_path):
    (tmp_path / "load.csv").write_text("ds,y\n2017-11-27 01:00:00+01:00,many\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        read_delimited(spark, tmp_path, "ds timestamp, y double").collect()


def test_read_delimited_rejects_column_order_mismatch(spark, tmp_path):
    (tmp_path / "places.csv").write_text("latitude,longitude\n45,2\n")
    with pytest.raises(Exception, match="header does not conform|FAILED_READ_FILE"):
        read_delimited(spark, tmp_path, "longitude double, latitude double").collect()


def test_large_file_is_split_into_multiple_partitions(spark, tmp_path):
    (tmp_path / "load.csv").write_text("y\n" + "1234.5678\n" * 200_000)
    partition_counts = collect_sorted_rows(
        read_delimited(spark, tmp_path, "y double")
        .groupBy(F.spark_partition_id())
        .count(),
        "count",
    )
    assert len(partition_counts) > 1 and sum(n for (n,) in partition_counts) == 200_000


def test_password_decrypts_archive_without_leaking_into_query_plan(spark, capsys):
    archives_df = create_df(
        spark, [(make_encrypted_zip("t.csv", "text", "open sesame"),)], "payload binary"
    )
    assert collect_sorted_rows(unzip_member(archives_df, "t.csv", "wrong")) == [
        ("unreadable", None, 0, None)
    ]
    extracted_df = unzip_member(archives_df, "t.csv", "open sesame")
    assert collect_sorted_rows(extracted_df) == [("ok", True, 0, "text")]
    extracted_df.explain(extended=True)
    assert "sesame" not in capsys.readouterr().out


def test_chunked_extraction_preserves_line_numbers_and_is_atomic(spark):
    text = "header\r\n" + "".join(
        f"é{line_no}\r\n" if line_no % 7 else "\n" for line_no in range(2, 3000)
    )
    valid_zip = make_encrypted_zip("t.csv", text, "open sesame")
    corrupt_tail_zip = valid_zip[:-100] + bytes([valid_zip[-100] ^ 1]) + valid_zip[-99:]
    archives_df = create_df(
        spark, [(1, valid_zip), (2, corrupt_tail_zip)], "file_id int, payload binary"
    )
    extracted_df = unzip_member(archives_df, "t.csv", "open sesame", chunk_bytes=500)
    assert (
        max(len(text or "") for (text,) in collect_sorted_rows(extracted_df, "text"))
        < 520
    )
    assert collect_sorted_rows(
        extracted_df.where("lines_skipped = 0"), "file_id", "status"
    ) == [(1, "ok"), (2, "unreadable")]
    lines = collect_sorted_rows(
        extract_data_lines(extracted_df, F.col("text"), ["file_id"])
    )
    assert lines == [
        (1, line_no, f"é{line_no}") for line_no in range(2, 3000) if line_no % 7
    ]


def test_corrupt_archives_neither_fail_job_nor_return_corrupt_data(spark):
    text = "date;time\n" * 20
    corrupt_archives = [
        (bytes([*valid_zip[:offset], byte, *valid_zip[offset + 1 :]]),)
        for valid_zip in (
            make_zip({"t.csv": text}),
            make_encrypted_zip("t.csv", text, "open sesame"),
        )
        for offset in range(len(valid_zip))
        for byte in (0, 12, 14, 64, 255)
    ]
    extracted_df = unzip_member(
        create_df(spark, corrupt_archives, "payload binary"), "t.csv", "open sesame"
    )
    assert set(collect_sorted_rows(extracted_df, "status", "text")) == {
        ("ok", text),
        ("no_member", None),
        ("unreadable", None),
    }
