"""A Spark session with the settings the jobs run best under. Any other session works too."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Parsing text costs far more than opening a file, so even small inputs are worth splitting.
    "spark.sql.files.openCostInBytes": "512k",
    # Recording the Python call site of every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Maps (session, config key) to its active overrides, newest first, followed by the original value.
_active_overrides: dict[tuple[SparkSession, str], list[str | None]] = {}
_lock = Lock()


def get_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master and resources come from spark-submit or `overrides`."""
    settings = {**SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName("pagetide").config(map=settings).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings and restore them on exit.

    Contexts may overlap across threads. The original value is restored when the last one exits.
    """
    with _lock:
        for key, value in settings.items():
            _active_overrides.setdefault(
                (spark, key), [spark.conf.get(key, None)]
            ).insert(0, value)
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _lock:
            for key, value in settings.items():
                value_stack = _active_overrides[spark, key]
                value_stack.remove(value)
                if value_stack[0] is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value_stack[0])
                if len(value_stack) == 1:
                    del _active_overrides[spark, key]
