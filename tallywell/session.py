"""Spark session helpers. These settings only affect performance, never job results."""

import sys
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed partitions in shuffle joins, even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The default, INT96, has no statistics, so timestamp filters cannot skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

_LOCAL_SETTINGS = {
    "spark.ui.showConsoleProgress": "false",
    # Capturing the Python call site of every expression takes longer than running a small query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Local files are cheap to open, so even files of a few megabytes are worth splitting.
    "spark.sql.files.openCostInBytes": "512k",
    # Reuse generated code across streams and queries instead of recompiling it.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Listing a year of daily partitions on local disk is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
}
if sys.platform == "linux":
    # Without its native library, Hadoop spawns a `chmod` process for every file and folder.
    _LOCAL_SETTINGS["spark.driver.extraJavaOptions"] = (
        "-Djdk.lang.Process.launchMechanism=vfork"
    )


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session on the `spark-submit` cluster, with `settings` overriding the defaults."""
    return _get_or_create_session(settings or {})


def get_local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session tuned for a single machine and small files."""
    core_settings = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
    }
    return _get_or_create_session(
        {**_LOCAL_SETTINGS, **core_settings, **(settings or {})}
    )


def _get_or_create_session(settings: Mapping[str, str]) -> SparkSession:
    builder = SparkSession.builder.appName("tallywell")
    return builder.config(map={**_SETTINGS, **settings}).getOrCreate()


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a SQL setting, restoring its previous value on exit."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone `spark` with overridden `settings`, which apply whenever the clone's plans execute."""
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for key, value in settings.items():
        cloned_session.conf.set(key, value)
    return cloned_session
