import math
import re
from pathlib import Path

import pytest

from morrowatt.cli import discover_jobs
from tests.sample import make_zip
from tests.support import timestamp_at, collect_sorted_rows

ROOT = Path(__file__).parents[1]


def test_documented_jobs_match_discovered_jobs():
    documented_jobs = re.findall(
        r"^- `(\w+)`: (.*)$", (ROOT / "JOBS.md").read_text(), re.MULTILINE
    )
    assert documented_jobs == [
        (name, job.__doc__.splitlines()[0]) for name, job in discover_jobs().items()
    ]


def test_readme_raw_files_example_runs(spark, tmp_path):
    temperatures = {
        timestamp_at(hour): round(8 + 5 * math.sin(hour / 7), 1)
        for hour in range(-300, 120)
    }
    load_csv = "".join(
        f"{ds},{50000 + 2400 * (15 - t)}\n" for ds, t in temperatures.items()
    )
    weather_csv = "".join(
        f"{ds},0,{t - 3},0,{t + 1}\n" for ds, t in temperatures.items()
    )
    (tmp_path / "load.csv").write_text(f"ds,y\n{load_csv}")
    (tmp_path / "stations.csv").write_text("station_id;weight\n002;0.25\n010;0.75\n")
    (tmp_path / "weather.zip").write_bytes(
        make_zip(
            {"temperatures.csv": f"ds,X002_0,X002_24,X010_0,X010_24\n{weather_csv}"}
        )
    )

    readme = (ROOT / "README.md").read_text()
    (example_code,) = (
        code
        for code in re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
        if "read_zipped_csv" in code
    )
    namespace = {"spark": spark, "folder": tmp_path}
    exec(example_code, namespace)
    approx_zero = pytest.approx(0, abs=1e-6)
    assert collect_sorted_rows(namespace["report"], "split", "n", "rmse") == [
        ("test", 24, approx_zero),
        ("train", 396, approx_zero),
    ]
