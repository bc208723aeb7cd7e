"""Tests for reading zipped CSV files of any schema. All data, including malformed input and the password, is synthetic."""

import random

import pandas as pd
import pytest

from morrowatt.operators.checks import DataError
from morrowatt.sources.zipped_csv import extract_csv_files, read_zipped_csv
from tests import brute_force
from tests.sample import make_encrypted_zip, make_zip
from tests.support import (
    assert_frames_equal,
    timestamp_at,
    create_df,
    collect_sorted_rows,
)

SCHEMA = "id string, ds timestamp, `Load.t0` double"


@pytest.fixture
def inbox(tmp_path):
    (input_dir := tmp_path / "inbox").mkdir()
    unencrypted_zip = make_zip(
        {
            "t.csv": "ds;id;Load.t0;x\n2017-11-27 01:00:00+01:00;002;1.5;9\n",
            "u.csv": "?",
        }
    )
    (input_dir / "a.zip").write_bytes(unencrypted_zip)
    (input_dir / "b.zip").write_bytes(
        make_encrypted_zip(
            "t.csv", "Load.t0;ds;id\r\nNA;2017-11-27 01:00;010\r\n", "open sesame"
        )
    )
    return input_dir


def test_reads_multiple_archives_by_column_name(spark, inbox):
    df = read_zipped_csv(spark, inbox / "*.zip", "t.csv", SCHEMA, ";", "open sesame")
    assert collect_sorted_rows(df) == [
        ("002", timestamp_at(0), 1.5),
        ("010", timestamp_at(1), None),
    ]
    with pytest.raises(DataError, match="b.zip.*unreadable"):
        read_zipped_csv(spark, inbox, "t.csv", SCHEMA, ";", "wrong")
    with pytest.raises(FileNotFoundError):
        read_zipped_csv(spark, inbox / "*.rar", "t.csv", SCHEMA)


@pytest.mark.parametrize(
    ("sep", "chunk_bytes"), [(";", 1 << 20), (",", 1), ("|", 40), ("\t", 40)]
)
def test_parsing_matches_csv_module_for_any_chunk_size(spark, sep, chunk_bytes):
    rng = random.Random(sep)
    unquoted_fields = [
        "",
        "NA",
        " NaN ",
        "-1.50",
        "1e3",
        "é",
        "2017-10-29 02:00:00+01:00",
        "2017-02-30 00:00:00",
        'a"b',
        ' "c"',
    ]
    quoted_fields = [
        '""',
        '" 7 "',
        f'"x{sep}y"',
        '"two\nlines"',
        '"\r\n\r\n"',
        '"say ""hi""\n"',
        '"tail"ed',
        '"open',
    ]

    def generate_csv_text() -> str:
        n_columns = rng.randint(1, 4)
        field_counts = rng.choices(
            [n_columns] * 6 + [0, n_columns + 1], k=rng.randint(0, 25)
        )
        lines = [
            sep.join(rng.choices(unquoted_fields * 3 + quoted_fields, k=n_fields))
            for n_fields in field_counts
        ]
        header = sep.join(rng.choices(["file_id", " ds ", '"a\nb"', "NA"], k=n_columns))
        return "".join(
            line + rng.choice(["\n", "\r\n"]) for line in [header, *lines]
        ).removesuffix("\r\n")

    csv_texts = [generate_csv_text() for _ in range(60)] + [
        "",
        f'a{sep}b\n"{'""' * 30_000}"{sep}1',
    ]
    archives_df = create_df(
        spark,
        [(n, make_zip({"t.csv": text})) for n, text in enumerate(csv_texts)],
        "n int, payload binary",
    )
    cells_df = extract_csv_files(
        archives_df, "t.csv", sep, chunk_bytes=chunk_bytes
    ).cells()
    expected = [
        (n, *cell)
        for n, text in enumerate(csv_texts)
        for cell in brute_force.parse_csv_cells(text, sep)
    ]
    assert_frames_equal(cells_df, pd.DataFrame(expected, columns=cells_df.columns))
