"""Tests for the strict station and holiday reference data readers. All files, including invalid ones, are synthetic."""

from datetime import date

import pytest

from morrowatt.cli import main
from morrowatt.operators.checks import DataError
from morrowatt.session import setting
from morrowatt.sources.registers import read_holidays, read_stations
from morrowatt.sources.tables import Tables
from tests.support import collect_sorted_rows


def test_read_stations_uses_per_file_headers_and_zone_is_optional(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "latitude;longitude;note;weight;station_id\n45;2;x;0.4;002\n"
    )
    (tmp_path / "b.csv").write_text("station_id;weight\n010;0.6\n")
    assert collect_sorted_rows(read_stations(spark, tmp_path)) == [
        ("002", 0, None, 2, 45, 0.4),
        ("010", 0, None, None, None, 0.6),
    ]
    (tmp_path / "c.csv").write_text("id;weight\n011;0\n")
    with pytest.raises(DataError, match="c.csv has no header with station_id"):
        read_stations(spark, tmp_path)


@pytest.mark.parametrize("n_others", [62, 3000])
def test_read_stations_reads_last_column_of_wide_file(spark, tmp_path, n_others):
    header = [
        "station_id",
        "weight",
        *(f"note_{i}" for i in range(n_others)),
        "zone_id",
    ]
    (tmp_path / "wide.csv").write_text(
        f"{';'.join(header)}\n002;1;{'"a;b";' * n_others}7\n"
    )
    assert collect_sorted_rows(
        read_stations(spark, tmp_path), "station_id", "zone_id"
    ) == [("002", 7)]


def test_read_stations_supports_column_mapping_custom_separator_and_bom(
    spark, tmp_path
):
    (tmp_path / "masts.csv").write_text(
        '"Code", Share ,station_name\nNA,0.5,""\n7, 0.5 ,"two\nlines"', "utf-8-sig"
    )
    stations_df = read_stations(
        spark, tmp_path, {"station_id": "Code", "weight": "Share"}, sep=","
    )
    assert collect_sorted_rows(stations_df, "station_id", "weight", "station_name") == [
        ("7", 0.5, "two\nlines"),
        ("NA", 0.5, ""),
    ]


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("station_id;weight\n002;1\n\n003\n", "record 4 has not as many fields"),
        ("station_id;weight\n002;0;5\n", "record 2 has not as many fields"),
        ('station_id;weight\n"002;0.5\n003;0.5\n', "record 2 has not as many fields"),
        ("station_id;weight\n002;\n", "record 2 has no weight"),
        ("station_id;weight\n;1\n", "record 2 has no station_id"),
        ("station_id;weight\n002;0,5\n", "record 2 has an unreadable weight"),
        ("station_id;weight\n002;1d\n", "record 2 has an unreadable weight"),
        ("station_id;weight;weight\n002;1;0\n", "has weight twice"),
        ("station_id;weight;zone_id\n002;1;4\n003;1;\n", "station 003 has no zone_id"),
        ("station_id;weight\n002;0.5\n002;0.5\n", ""),
        ("", "has no header"),
    ],
)
def test_invalid_station_file_raises_error_with_filename(
    spark, tmp_path, text, complaint
):
    (tmp_path / "masts.csv").write_text(text)
    with setting(spark, "spark.sql.ansi.enabled", "false"), pytest.raises(
        DataError, match=f"masts.csv.*{complaint}"
    ):
        read_stations(spark, tmp_path / "masts.csv")


@pytest.mark.parametrize(
    ("lines", "complaint"),
    [
        ("2017-12-25;Millers; Weavers", "feasts.csv: record 2 has not as many fields"),
        ("2017-12-25;", "feasts.csv: record 2 has no holiday"),
        ("2017-02-30;Leap", "feasts.csv: record 2 has an unreadable ds"),
        ("2017-12;Frost", "feasts.csv: record 2 has an unreadable ds"),
        ("2017-12-25 to 26;Frost", "feasts.csv: record 2 has an unreadable ds"),
        (
            "2017-12-25;One\n2017-12-25;Two",
            "several rows share holiday_date.*feasts.csv",
        ),
    ],
)
def test_invalid_holiday_file_raises_error_with_filename(
    spark, tmp_path, lines, complaint
):
    (tmp_path / "feasts.csv").write_text(f"ds;holiday\n{lines}\n")
    with pytest.raises(DataError, match=complaint):
        read_holidays(spark, tmp_path)


@pytest.mark.parametrize("encoding", ["ISO-8859-1", "UTF-16"])
def test_non_utf8_holiday_file_requires_explicit_encoding(spark, tmp_path, encoding):
    (tmp_path / "feasts.csv").write_text("ds;holiday\n2017-12-25;Noël\n", encoding)
    with pytest.raises(
        DataError, match="feasts.csv(: record 2 is not UTF-8| has no header)"
    ):
        read_holidays(spark, tmp_path)
    assert collect_sorted_rows(read_holidays(spark, tmp_path, encoding=encoding)) == [
        (date(2017, 12, 25), "Noël")
    ]


def test_read_stations_allows_undecodable_unused_columns_and_literal_replacement_characters(
    spark, tmp_path
):
    (tmp_path / "a.csv").write_text(
        "station_id;weight;note\n002;0.5;déplacée\n", "ISO-8859-1"
    )
    (tmp_path / "b.csv").write_text(
        "station_id;weight;station_name\n003;0.5;N\ufffdmes\n", "UTF-8"
    )
    assert collect_sorted_rows(read_stations(spark, tmp_path), "station_name") == [
        ("N\ufffdmes",),
        (None,),
    ]


def test_ingest_registers_accepts_custom_names_and_preserves_both_tables_on_invalid_file(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("morrowatt.cli.build_session", lambda master: spark)
    command = [
        "ingest_registers",
        str(tmp_path),
        "--output-dir",
        str(tmp_path / "tables"),
    ]
    command += "--station-file masts.csv --station-column Code --weight-column Share --name-column Place".split()
    command += "--register-encoding ISO-8859-1".split()
    (tmp_path / "masts.csv").write_text("Code;Place;Share\n002;Nîmes;1\n", "ISO-8859-1")
    (tmp_path / "holidays.csv").write_text("ds;holiday\n2017-12-25;Frost\n")
    main(command)

    (tmp_path / "masts.csv").write_text("Code;Place;Share\n002;Sete\n")
    (tmp_path / "holidays.csv").write_text("ds;holiday\n2018-05-01;Thaw\n")
    with pytest.raises(DataError, match="masts.csv"):
        main(command)
    tables = Tables(spark, tmp_path / "tables")
    assert collect_sorted_rows(
        tables["weather_stations"], "station_id", "station_name", "weight"
    ) == [("002", "Nîmes", 1)]
    assert collect_sorted_rows(tables["holidays"], "holiday") == [("Frost",)]


def test_missing_station_file_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_stations(spark, tmp_path / "nowhere.csv")
