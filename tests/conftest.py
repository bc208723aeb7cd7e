import os
import sys
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from morrowatt.session import build_session
from morrowatt.sources.archives import PASSWORD_ENV_VAR
from tests import sample

TEST_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    # Results must not depend on the session time zone, so use one with a large, fractional UTC offset and DST.
    "spark.sql.session.timeZone": "America/St_Johns",
    "spark.driver.memory": "4g",
    # Disable the optimising JIT compiler: its overhead outweighs the benefit for many short queries.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setenv("PYSPARK_PYTHON", sys.executable)
        monkeypatch.setenv(PASSWORD_ENV_VAR, sample.PASSWORD)
        session = build_session("local[*]", TEST_SETTINGS)
        session.sparkContext.setLogLevel("ERROR")
        yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the directory of a realistic dataset with about twenty series."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    """Write the small edge-case tables from :mod:`tests.sample` and return their directory."""
    return sample.write_tables(
        tmp_path_factory.mktemp("odd"), sample.make_edge_case_tables()
    )
