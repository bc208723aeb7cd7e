"""Spark session configuration. These settings only affect performance: any session gives the same results."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import SparkConf
from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this encoding has statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    # Jobs share most of their stages, so a larger codegen cache avoids recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

TUNING_SETTINGS = {
    # Readings and text files compress so well that a few hundred kB justify a separate task.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # For the same reason, Spark would underestimate a feed from its size on disk and broadcast it.
    "spark.sql.sources.fileCompressionFactor": "10",
    # Prefer a shuffled hash join to a sort-merge join when every partition of one side fits this size at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Split skewed join partitions even when an aggregation on the same key follows.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile larger methods, and a wide model's prediction code would exceed this limit.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def apply_tuning(spark: SparkSession) -> SparkSession:
    """Apply :data:`TUNING_SETTINGS` without overriding values already set on the session."""
    for key, value in TUNING_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


_conf_overrides_lock = threading.Lock()
_conf_overrides: dict[tuple[SparkSession, str], tuple[int, str | None]] = {}


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a setting, restoring the original value when the last active override of it exits."""
    with _conf_overrides_lock:
        ref_count, original_value = _conf_overrides.get(
            (spark, key), (0, spark.conf.get(key, None))
        )
        _conf_overrides[spark, key] = ref_count + 1, original_value
        spark.conf.set(key, value)
    try:
        yield
    finally:
        with _conf_overrides_lock:
            ref_count, _ = _conf_overrides.pop((spark, key))
            if ref_count > 1:
                _conf_overrides[spark, key] = ref_count - 1, original_value
            elif original_value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, original_value)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to spark-submit."""
    conf = (
        SparkConf()
        .setAppName("morrowatt")
        .setAll(list({**STARTUP_SETTINGS, **(settings or {})}.items()))
    )
    if master:
        conf.setMaster(master)
    return apply_tuning(SparkSession.builder.config(conf=conf).getOrCreate())
