"""A small power grid dataset covering all known edge cases in the source feeds.

All data is synthetic, including the password, the malformed lines and the corrupt archives.
"""

import io
import struct
import zipfile
import zlib
from datetime import date, timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq

from morrowatt.sources.tables import SCHEMAS
from tests.support import create_arrow_table

# Test-only password, also used by the sample archives in TEST_DATA_DIR.
PASSWORD = "sample-only"

HOUR = timedelta(hours=1)
INVALID_VALUES = (None, float("nan"), float("inf"), float("-inf"))

STATIONS = [
    ("002", 1, ' Mast; "Upper" ', -3.5, 43.25, 0.25),
    ("010", 1, "Lèmor\nWest", None, None, 0.75),
    ("2", 1, "", -3.0, 44.0, 0.0),
    ("051", 2, None, 1.0, 45.0, 0.6),
    ("052", 2, "Stuck sensor", 1.5, 45.5, 0.3),
    ("099", 3, "Never reports", 2.0, 46.0, 1.0),
]
SERIES = [
    (1, 1, "002", "Four years, in stretches", "national", 1.0),
    (2, 1, "010", "Every half hour", "region", 0.02),
    (3, 2, "051", "With spikes", "feeder", 0.001),
    (4, 2, "777", "Constant", "feeder", 0.01),
    (5, 1, "002", "All zero", "feeder", None),
    (6, 1, None, "One row", None, 0.01),
    (7, None, None, "No zone", "feeder", 0.01),
    (8, 3, "099", "No weather", "feeder", 0.01),
    (9, 1, "002", "No readings", "feeder", 0.01),
    (10, 1, "002", "Only test hours", "feeder", 0.01),
]
HOLIDAYS = [
    (date(2016, 12, 16), "Fête du Givre"),
    (date(2016, 12, 23), 'Millers, "Weavers"'),
    (date(2016, 12, 25), " Long Night"),
    (date(2017, 11, 29), " Long Night"),
    (date(2017, 12, 2), "Fête du Givre"),
    (date(2017, 12, 3), "Only in the test period"),
]


def _make_date_range(start_date: str, days: int, freq: str = "h") -> pd.DatetimeIndex:
    start = pd.Timestamp(start_date, tz="UTC")
    return pd.date_range(start, start + 24 * days * HOUR, freq=freq, inclusive="left")


WINTER_TIMESTAMPS = _make_date_range("2016-12-08", 20)
AUTUMN_TIMESTAMPS = _make_date_range("2017-11-18", 18)
MONTHLY_RANGES = [
    _make_date_range(str(day.date()), 2)
    for day in pd.date_range("2014-01-07", periods=30, freq="29D")
]
ALL_TIMESTAMPS = WINTER_TIMESTAMPS.append(
    [
        AUTUMN_TIMESTAMPS,
        _make_date_range("2014-01-14", 2),
        _make_date_range("2018-12-19", 2),
        *MONTHLY_RANGES,
    ]
)


def _simulate_temperature(ds: pd.Timestamp) -> float:
    return (
        13
        - 9 * np.cos(2 * np.pi * ds.dayofyear / 365)
        + 3 * np.sin(2 * np.pi * ds.hour / 24)
        + 4 * np.sin(ds.day)
    )


def _simulate_load(ds: pd.Timestamp) -> float:
    return (
        50000
        + 2400 * max(0, 15 - _simulate_temperature(ds))
        + 300 * ds.hour
        + 6000 * (ds.weekday() < 5)
    )


def _simulate_deliveries(
    rng: np.random.Generator, ds: pd.Timestamp, value: float, revision_delta: float
) -> list[tuple]:
    """Return ``(ds, value, arrival)`` rows for one true value: usually one row, occasionally none or several."""
    arrival = ds.floor("D") + 26 * HOUR
    revised_value = round(value + revision_delta, 2)
    record = (ds, value, arrival)
    invalid_value = INVALID_VALUES[rng.integers(len(INVALID_VALUES))]
    fault_scenarios = [
        [],
        [record, record, record],
        [record, (ds, revised_value, arrival)],
        [(ds, revised_value, arrival), (ds, value, arrival + 400 * HOUR)],
        [record, (ds, invalid_value, arrival + HOUR)],
        [(ds, invalid_value, arrival)],
        [(ds, value, arrival + 22 * HOUR)],
        [
            record,
            (None, value, arrival),
            (ds + timedelta(microseconds=1), revised_value, arrival),
        ],
    ]
    return (
        fault_scenarios[rng.integers(len(fault_scenarios))]
        if rng.random() < 0.04
        else [record]
    )


def _make_readings(rng: np.random.Generator) -> list[tuple]:
    scales = {1: 1.0, 2: 0.02, 3: 0.001, 7: 0.01, 8: 0.01, 10: 0.01, 404: 0.01}
    timestamps = {
        1: ALL_TIMESTAMPS,
        2: WINTER_TIMESTAMPS.append(_make_date_range("2017-11-20", 14, "30min")),
        3: WINTER_TIMESTAMPS.append(AUTUMN_TIMESTAMPS[:-24]),
    }
    timestamps |= {
        7: WINTER_TIMESTAMPS,
        8: AUTUMN_TIMESTAMPS[:30],
        10: AUTUMN_TIMESTAMPS[-60:],
        404: AUTUMN_TIMESTAMPS[280:340],
    }
    rows = []
    for series_id, scale in scales.items():
        for ds in timestamps[series_id]:
            spike_factor = (
                rng.choice([1, 0, -1, 2.5], p=[0.985, 0.005, 0.005, 0.005])
                if series_id == 3
                else 1
            )
            value = round(
                scale * spike_factor * (_simulate_load(ds) + rng.normal(0, 500)), 2
            )
            rows += [
                (series_id, *row)
                for row in _simulate_deliveries(rng, ds, value, 100 * scale)
            ]
    rows += [
        (4, ds, 780.1, ds + HOUR, " ")
        for ds in WINTER_TIMESTAMPS.append(AUTUMN_TIMESTAMPS)
    ]
    rows += [(5, ds, 0.0, ds + HOUR, "") for ds in AUTUMN_TIMESTAMPS[260:340]]
    rows += [
        (6, AUTUMN_TIMESTAMPS[5], 757.8, AUTUMN_TIMESTAMPS[9], "vérifié"),
        (405, None, None, AUTUMN_TIMESTAMPS[0]),
    ]
    return [rows[index] for index in rng.permutation(len(rows))]


def _weather(rng: np.random.Generator) -> list[tuple]:
    rows = []
    for offset, station_id in enumerate(("002", "010", "2", "051", "052", "777")):
        for ds in (
            ALL_TIMESTAMPS
            if offset < 3
            else WINTER_TIMESTAMPS.append(AUTUMN_TIMESTAMPS)
        ):
            true_temperature = _simulate_temperature(ds) + offset
            observed, revision_delta = (
                (7.1, 0)
                if station_id == "052"
                else (round(true_temperature + rng.normal(), 1), 0.5)
            )
            forecast = round(true_temperature + rng.normal(0, 0.3), 1)
            has_separate_forecast = rng.random() < 0.3
            for timestamp, value, arrival in _simulate_deliveries(
                rng, ds, observed, revision_delta
            ):
                rows.append(
                    (
                        station_id,
                        timestamp,
                        value,
                        None if has_separate_forecast else forecast,
                        arrival,
                    )
                )
            if has_separate_forecast:
                rows += [
                    (station_id, timestamp, None, *rest)
                    for timestamp, *rest in _simulate_deliveries(rng, ds, forecast, 0.5)
                ]
    return rows


def _make_forecasts(rng: np.random.Generator) -> list[tuple]:
    noise_by_model = {"desk": 0.02, "bureau": 0.1, "legacy": 0.2, "Bureau ": 0.05}
    rows = [(4, "desk", ds, 780.1, ds) for ds in AUTUMN_TIMESTAMPS[290:330]]
    rows += [(4, "entrant", ds, 780.1, ds) for ds in AUTUMN_TIMESTAMPS[300:303]]
    rows += [
        (2, "desk", AUTUMN_TIMESTAMPS[100] + HOUR / 2, 1500.0, AUTUMN_TIMESTAMPS[0])
    ]
    for series_id, scale in ((1, 1.0), (3, 0.001), (5, 0.01), (9, 0.01)):
        for model, stddev in noise_by_model.items():
            for ds in AUTUMN_TIMESTAMPS[240:360]:
                value = round(scale * _simulate_load(ds) * rng.normal(1, stddev), 2)
                rows += [
                    (series_id, model, *row)
                    for row in _simulate_deliveries(rng, ds, value, scale * 900)
                    if row[0]
                ]
    return rows


EDGE_CASE_NUMBERS = [
    "",
    "NA",
    "NaN",
    " 7.5 ",
    "-0",
    "#ERR",
    "12,5",
    "1e3",
    "+4",
    "5.",
    ".5",
    "٣",
    "\t6",
    "nan",
    "8 ",
]


def _make_hourly_files() -> list[tuple]:
    timestamps = [
        "2017-10-29 02:00:00+02:00",
        "2017-10-29 02:00:00+01:00",
        "2017-10-29 01:00:00Z",
        " 2017-11-20 05:00:00 ",
        "2017-11-20 01:30:00-03:30",
        "2017-11-20 05:15:00",
        "2017-02-30 00:00:00",
        "2017-11-20 24:00:00",
        "2017-11-20 5:00:00",
        "2017-11-20T05:00:00",
        "2017-11-20 05:00",
        "2017-11-20 05:00:00+01",
    ]
    timestamp_cases_csv = "ds,y\n" + "".join(
        f"{timestamp},{index}.5\n" for index, timestamp in enumerate(timestamps)
    )
    numeric_case_lines = "".join(
        f"2017-11-20 {hour:02}:00:00Z,{text}\r\n"
        for hour, text in enumerate(EDGE_CASE_NUMBERS)
    )
    malformed_csv = (
        "ds,y\r\n\r\n  \r\nds,y\r\n"
        + numeric_case_lines
        + "# 再送\r\n2017-11-21 00:00:00,1\r"
    )
    earlier_csv = (
        "ds,y\n2017-11-20 00:00:00,780.1\n2017-11-20 03:00:00,1\n2017-11-20 05:00:00,2"
    )
    files = [
        (1, 3, timestamp_cases_csv),
        (3, 4, malformed_csv),
        (3, 4, malformed_csv),
        (2, 4, earlier_csv),
    ]
    files += [(4, 4, None), (5, 4, ""), (6, 9, "ds,y")]
    return [
        (file_id, series_id, "load.csv", text) for file_id, series_id, text in files
    ]


def _format_wide_csv(header: str, timestamps: pd.DatetimeIndex, format_values) -> str:
    return "\n".join(
        [
            f"date;time;{header}",
            *(f"{ds:%Y-%m-%d;%H:%M};{format_values(ds)}" for ds in timestamps),
        ]
    )


def _make_regional_files(rng: np.random.Generator) -> list[tuple]:
    def format_loads(ds: pd.Timestamp) -> str:
        region1_load, region2_load = (
            round(share * _simulate_load(ds) + rng.normal(0, 200))
            for share in (0.4, 0.6)
        )
        return f"{region1_load};{region2_load if rng.random() > 0.05 else 'NA'};{region1_load + region2_load + rng.integers(2)};x"

    valid_csv = _format_wide_csv(
        "Load.R01.t0;Load.R 2.t0;Load.NAT.t0;load.R03.t0",
        _make_date_range("2017-11-22", 12, "30min"),
        format_loads,
    )
    header = " Load NAT t0 ;Load R01 t0;Load.R01.t0"
    malformed_csv = _format_wide_csv(
        header,
        _make_date_range("2017-11-29", 1)[:15],
        lambda ds: f"9;8;{EDGE_CASE_NUMBERS[ds.hour]}",
    )
    malformed_csv += "\r\n\r\n2017-11-31;00:00;1;2;3\r\n2017-11-29;7:00;1;2;3\r\n2017-11-29;20:00;1;2\r\ndate;time;a;b;c\r\n"
    total_only_csv = _format_wide_csv(
        "Load.NAT.t0", _make_date_range("2017-11-30", 2), lambda ds: ds.hour
    )
    files = [
        (1, 1, valid_csv),
        (2, 1, malformed_csv),
        (2, 1, malformed_csv),
        (3, 2, total_only_csv),
        (4, 2, None),
        (5, 2, "Error 503\nTry again"),
    ]
    return [(file_id, zone_id, "regions.csv", text) for file_id, zone_id, text in files]


def make_zip(members: dict[str, str]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def make_encrypted_zip(name: str, text: str, password: str = PASSWORD) -> bytes:
    """Build a single-file archive with legacy ZipCrypto encryption, which the standard library reads but cannot write."""
    keys = [0x12345678, 0x23456789, 0x34567890]

    def update_keys(byte: int) -> None:
        keys[0] = zlib.crc32(bytes([byte]), keys[0] ^ 0xFFFFFFFF) ^ 0xFFFFFFFF
        keys[1] = ((keys[1] + keys[0] % 256) * 134775813 + 1) % 2**32
        keys[2] = zlib.crc32(bytes([keys[1] >> 24]), keys[2] ^ 0xFFFFFFFF) ^ 0xFFFFFFFF

    for byte in password.encode():
        update_keys(byte)
    plaintext, ciphertext = text.encode(), bytearray()
    for byte in bytes(11) + bytes([zlib.crc32(plaintext) >> 24]) + plaintext:
        ciphertext.append(byte ^ ((keys[2] | 2) * ((keys[2] | 2) ^ 1) >> 8) % 256)
        update_keys(byte)
    header_fields = struct.pack(
        "<5H3L2H",
        20,
        1,
        0,
        0,
        33,
        zlib.crc32(plaintext),
        len(ciphertext),
        len(plaintext),
        len(name),
        0,
    )
    member = b"PK\3\4" + header_fields + name.encode() + ciphertext
    central_directory = b"PK\1\2\x14\0" + header_fields + bytes(14) + name.encode()
    return (
        member
        + central_directory
        + b"PK\5\6"
        + struct.pack("<4H2LH", 0, 0, 1, 1, len(central_directory), len(member), 0)
    )


def _make_weather_archives() -> list[tuple]:
    def format_temperatures(ds: pd.Timestamp) -> str:
        return (
            ";".join(f"{_simulate_temperature(ds) + column:.1f}" for column in range(7))
            + ";cloudy"
        )

    header = "X002Th+0;X002Th+24;X010Th+24;X010Th+0;X2Th+0;X2Th+24;X051Th+0;X002Th+48"
    valid_zip = make_zip(
        {
            "notes.txt": "",
            "weather.csv": _format_wide_csv(
                header, _make_date_range("2017-11-28", 4, "30min"), format_temperatures
            ),
        }
    )
    edge_case_payload = _format_wide_csv(
        "X002Th+0;X010Th+0;X010Th+24",
        _make_date_range("2017-11-29", 1)[:15],
        lambda ds: f"1;2;{EDGE_CASE_NUMBERS[ds.hour]}",
    )
    edge_case_payload += "\r\n\r\n2017-11-29;03:00;NA;5;6\r\n2017-11-29;25:00;1;2;3\r\n2017-11-29;20:00;1"
    edge_case_payload = make_encrypted_zip("weather.csv", edge_case_payload)
    payloads = [
        valid_zip,
        edge_case_payload,
        None,
        valid_zip[:-30],
        make_zip({"Weather.csv": "date;time"}),
        make_zip({"weather.csv": ""}),
        make_zip({"weather.csv": "date;time;X9Th+0\n"}),
        make_encrypted_zip("weather.csv", "date;time", "another made-up password"),
    ]
    return [
        (file_id, 1, "weather.zip", payload)
        for file_id, payload in [*enumerate(payloads), (1, edge_case_payload)]
    ]


def _make_target_weather_archives() -> list[tuple]:
    def format_line(ds: pd.Timestamp) -> str:
        return f"{ds},{','.join(f'{_simulate_temperature(ds) + column:.1f}' for column in range(7))},cloudy"

    header = "target_time,002_0,002_24,010_24,010_0,2_0,2_24,7_0_0,002_48"
    valid_zip = make_zip(
        {
            "temperature.csv": "\n".join(
                [header, *map(format_line, _make_date_range("2017-11-19", 3, "30min"))]
            )
        }
    )
    edge_case_payload = "at_0, 002_0 ,010_24,010_24\r\n"
    edge_case_payload += "".join(
        f"2017-11-20 {hour:02}:00:00+01:00,NA,2,{text}\r\n"
        for hour, text in enumerate(EDGE_CASE_NUMBERS)
    )
    edge_case_payload += "\r\n2017-11-20 03:00:00,4,,\r\n2017-11-31 00:00:00,1,2,3\r\n2017-12-24 00:00:00Z,,NA,NaN"
    edge_case_payload = make_encrypted_zip("temperature.csv", edge_case_payload)
    payloads = [
        valid_zip,
        edge_case_payload,
        None,
        valid_zip[:-30],
        make_zip({"other.csv": header}),
        make_zip({"temperature.csv": header}),
        b"",
    ]
    other_zone_lines = [
        header.replace("002", "051").replace("010", "052"),
        *map(format_line, _make_date_range("2017-11-19", 2)[2:]),
    ]
    files = [
        (file_id, 1, "month.zip", payload)
        for file_id, payload in [*enumerate(payloads), (1, edge_case_payload)]
    ]
    return [
        *files,
        (7, 2, "month.zip", make_zip({"temperature.csv": "\n".join(other_zone_lines)})),
    ]


def _make_tariff_files() -> list[tuple]:
    first_tsv = "Date\tCatégorie\r\n2017-11-20\tBLUE\r\n2017-11-21\t red \r\n2017-11-22\tWHITE\r\n"
    first_tsv += "2017-11-31\tRED\r\nDonnées © à l'essai"
    second_tsv = "2017-11-19\tRED\n2017-11-22\t\n2017-11-23\tRED\tx\n"
    second_tsv += "2017-11-20\tRED\n2017-11-20\tindécis\n\n2017-11-29\tblue"
    return [
        (1, "a.xls", first_tsv.encode("latin-1")),
        (2, "b.xls", second_tsv.encode("latin-1")),
        (3, "c.xls", None),
    ]


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all input tables to ``data_dir`` as Parquet. Those missing from ``tables`` are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def make_edge_case_tables() -> dict[str, list[tuple]]:
    rng = np.random.default_rng(7)
    return {
        "load_readings": _make_readings(rng),
        "load_series": SERIES,
        "station_weather": _weather(rng),
        "weather_stations": STATIONS,
        "issued_forecasts": _make_forecasts(rng),
        "holidays": HOLIDAYS,
        "hourly_files": _make_hourly_files(),
        "regional_files": _make_regional_files(rng),
        "weather_archives": _make_weather_archives(),
        "target_weather_archives": _make_target_weather_archives(),
        "tariff_files": _make_tariff_files(),
    }
