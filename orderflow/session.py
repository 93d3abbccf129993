"""SparkSession helpers for the CLI and tests. The library itself accepts any session."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even if it introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Jobs run the same plans for every batch; at the default cache size, generated code is evicted between batches.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Maps (session ID, config key) to the original value followed by the active overrides.
_setting_overrides: dict[tuple[int, str], list[str | None]] = {}
_settings_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("orderflow").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a built-in Spark SQL setting with ``value`` for the duration of the block.

    Overrides from multiple threads may overlap; the last one to exit restores the original value.
    """
    with _settings_lock:
        values = _setting_overrides.setdefault((id(spark), key), [spark.conf.get(key)])
        values.append(value)
        spark.conf.set(key, value)
    try:
        yield
    finally:
        with _settings_lock:
            del values[len(values) - 1 - values[::-1].index(value)]
            if values[-1] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, values[-1])
            if len(values) == 1:
                del _setting_overrides[id(spark), key]


@contextmanager
def broadcasting_by_measured_size(spark: SparkSession) -> Iterator[None]:
    """Allow automatic broadcast joins only when AQE runtime statistics are within the session's threshold.

    Static size estimates are based on compressed bytes and ignore ``explode``, so they can be 100x too low.
    """
    static_key = "spark.sql.autoBroadcastJoinThreshold"
    aqe_key = "spark.sql.adaptive.autoBroadcastJoinThreshold"
    with (
        session_setting(
            spark, aqe_key, spark.conf.get(aqe_key) or spark.conf.get(static_key)
        ),
        session_setting(spark, static_key, "-1"),
    ):
        yield


@contextmanager
def tuned_for_small_files(spark: SparkSession) -> Iterator[None]:
    """Let each task list and read many small files. By default, a task lists one file and reads at most 32."""
    parallelism = str(spark.sparkContext.defaultParallelism)
    with (
        session_setting(
            spark,
            "spark.sql.sources.parallelPartitionDiscovery.parallelism",
            parallelism,
        ),
        session_setting(spark, "spark.sql.files.openCostInBytes", "32k"),
    ):
        yield
