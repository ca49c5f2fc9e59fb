"""Spark session helpers with defaults tuned for these jobs. The library also works with any other session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Iterative jobs checkpoint on every iteration, so let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.checkpoint.compress": "true",
    # Heavily duplicated posts can skew joins; split skewed partitions even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording a Python call site for every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    app_name: str = "moodtide", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session; master, memory and ``spark.checkpoint.dir`` come from the launcher or ``overrides``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SPARK_CONF, **(overrides or {})})
        .getOrCreate()
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session configuration, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
