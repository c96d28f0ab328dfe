"""Spark session setup for the CLI, and the library's only custom config option."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

BLOCK_CELLS_SETTING = "spark.factorloom.blockCells"
DEFAULT_BLOCK_CELLS = 8_000_000

# Spark config the jobs expect. Pass it to the builder if you create your own session.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.cleaner.periodicGC.interval": "2min",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and shuffle partitions are left to `spark-submit`."""
    builder = SparkSession.builder.appName("factorloom")
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session config value for the duration of a `with` block."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def block_cells(spark: SparkSession) -> int:
    """Return the maximum number of cells (rows times columns) one task may hold as a matrix."""
    return int(spark.conf.get(BLOCK_CELLS_SETTING, str(DEFAULT_BLOCK_CELLS)))
