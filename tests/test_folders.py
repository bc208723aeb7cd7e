"""Tests for jobs that read raw files. The password and all file contents, including corrupt ones, are synthetic."""

import math
import os

import pyarrow.parquet as pq
import pytest
from morrowatt.operators.checks import DataError
from morrowatt.sources.data_folders import DataFolders, FolderNames
from morrowatt.workspace import materialize
from tests.sample import make_encrypted_zip, make_zip
from tests.support import timestamp_at, sql, to_pandas


def save(path, content):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode() if isinstance(content, str) else content)


def corrupt_preserving_metadata(path):
    """Corrupt a file but preserve its size and timestamps, so the change is only detectable by rereading it."""
    original_stat = path.stat()
    save(path, "?" * original_stat.st_size)
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


@pytest.fixture(scope="module")
def areas(tmp_path_factory):
    """Create two data folders with colliding station and file IDs."""
    root = tmp_path_factory.mktemp("areas")
    load_by_hour = {0: 1, 24: 2, 24.5: 3, 25: 4, 26: "NA", 27: 5}
    load_csv = "ds,y\n" + "".join(
        f"{timestamp_at(hour)},{y}\n" for hour, y in load_by_hour.items()
    )
    weather_csv = f"target_time,02_24,01_0,01_24,02_0,99_0\n{timestamp_at(0)},1,2,3,4,5\n{timestamp_at(24)},10,20,30,40,\n{timestamp_at(25)},NA,7,7,7,7\n"
    save(
        root / "north/stations.csv",
        "weight;name;station_id\n0.25;Mast;01\n0.75;Field;02\n",
    )
    save(root / "north/holidays.csv", "ds;holiday\n2017-11-28;Fête\n")
    save(root / "north/hourly_files/1_1.csv", f"{load_csv}# sent again\n")
    save(
        root / "north/target_weather_archives/1.zip",
        make_encrypted_zip(
            "temperature.csv", f"{weather_csv}{timestamp_at(27)},,,,,9\nx\n"
        ),
    )
    save(root / "north/target_weather_archives/2.zip", "Error 503")
    save(root / "south/stations.csv", "station_id;weight\r\n01;1\r\n\r\n")
    save(root / "south/holidays.csv", "holiday;ds\n")
    save(root / "south/hourly_files/2_1.csv", load_csv)
    save(
        root / "south/target_weather_archives/1.zip",
        make_zip({"temperature.csv": weather_csv}),
    )
    return root


SOUTH_ROWS = [
    (2, timestamp_at(24), 2, None, 30, 2),
    (2, timestamp_at(25), 4, None, 7, None),
]


CUSTOM_NAMES = FolderNames(
    load_files="meter {series_id} (v{file_id}).txt",
    weather_archives="climate.zip",
    weather_member="t/wide.txt",
    weather_separator="|",
    observed_column="T.{station_id}",
    forecast_column="T.{station_id}+24",
    station_file="masts.csv",
    station_column="Code",
    weight_column="Share",
    holiday_file="f.csv",
    date_column="Day",
    holiday_column="Feast",
)
STUDY_HOURS = range(-500, 140)


def write_custom_folder(folder, test_load_factor=1):
    """Write two load series using custom file and column names. The second series starts after the cutoff."""
    temperatures = {hour: round(8 + 5 * math.sin(hour / 7), 1) for hour in STUDY_HOURS}
    load_by_hour = {
        hour: (50000 + 2400 * (15 - t)) * (test_load_factor if hour >= 96 else 1)
        for hour, t in temperatures.items()
    }
    load_lines = [f"{timestamp_at(hour)},{y}\n" for hour, y in load_by_hour.items()]
    weather_csv = "".join(
        f"{timestamp_at(hour)}|0|{t - 3}|0|{t + 1}\n"
        for hour, t in temperatures.items()
    )
    save(folder / "meter 7 (v1).txt", "".join(["when,MW\n", *load_lines]))
    save(folder / "meter 8 (v2).txt", "".join(["when,MW\n", *load_lines[-9:]]))
    save(folder / "meter 7 (v3).txt.bak", f"when,MW\n{timestamp_at(0)},1\n")
    save(
        folder / "climate.zip",
        make_encrypted_zip(
            "t/wide.txt", f"when|T.002|T.002+24|T.010|T.010+24\n{weather_csv}"
        ),
    )
    save(folder / "masts.csv", "Share;Code\n0.25;002\n0.75;010\n")
    save(folder / "f.csv", "Feast;Day\nFête;2017-11-28\n")
    save(folder / "README.txt", "")
    return load_by_hour


@pytest.mark.parametrize(
    ("name", "content", "complaint"),
    [
        (
            "a/masts.csv",
            "Share;Code\n0.25;002\n;010\n",
            "a/masts.csv: record 3 has no Share",
        ),
        ("a/masts.csv", "", "a/masts.csv has no header with Code"),
        ("a/f.csv", "Feast;Day\nFête\n", "a/f.csv: record 2 has not as many fields"),
        ("b/meter 9 (v1).txt", "", "b has load files but no masts.csv"),
    ],
)
def test_rejects_folder_with_invalid_or_missing_reference_file(
    spark, tmp_path, name, content, complaint
):
    write_custom_folder(tmp_path / "a")
    save(tmp_path / name, content)
    with pytest.raises(DataError, match=complaint):
        DataFolders(spark, tmp_path / "*", CUSTOM_NAMES)
