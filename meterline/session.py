"""Spark settings that the jobs depend on."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import RLock

from pyspark.sql import DataFrame, SparkSession

REQUIRED_SETTINGS = {
    # Meters record wall-clock times. Reading them as UTC avoids offset shifts and DST transitions.
    "spark.sql.session.timeZone": "UTC",
    # Spark's default, INT96, has no usable statistics, so time filters could not skip files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    # Split join partitions skewed by the busiest zone, even at the cost of an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Observed metrics arrive as a listener event, which a full queue would drop.
    "spark.scheduler.listenerbus.eventqueue.shared.capacity": "100000",
    # Recording a call site for every Column operation makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_settings_lock = RLock()


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings required for correct results to an existing session."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    return spark


@contextmanager
def temporary_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session setting for a short block, under a lock so it is always restored."""
    with _settings_lock:
        original_value = spark.conf.get(name)
        spark.conf.set(name, value)
        try:
            yield
        finally:
            spark.conf.set(name, original_value)


@contextmanager
def with_own_setting(rows: DataFrame, name: str, value: str) -> Iterator[DataFrame]:
    """Yield ``rows`` in a cloned session with one setting override, isolated from other threads."""
    spark = rows.sparkSession
    view = f"meterline_{uuid.uuid4().hex}"
    isolated_session = spark.newSession()
    inherited_conf = isolated_session.conf.getAll
    for conf_key, conf_value in (spark.conf.getAll | {name: value}).items():
        if inherited_conf.get(conf_key) != conf_value:
            isolated_session.conf.set(conf_key, conf_value)
    rows.createGlobalTempView(view)
    try:
        yield isolated_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view)


def build_session(
    app_name: str = "meterline", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings and any overrides in ``settings``."""
    builder = SparkSession.builder.appName(app_name)
    return configure(
        builder.config(map={**RECOMMENDED_SETTINGS, **(settings or {})}).getOrCreate()
    )
