"""Spark session builders, default SQL settings, and concurrent execution of actions."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def apply_default_config(spark: SparkSession) -> SparkSession:
    """Apply defaults for settings that the session has not set. Only entry points call this."""
    cores = spark.sparkContext.defaultParallelism
    defaults = {
        # A small shuffle can still write hundreds of output partitions, so preserve parallelism.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
        # Split skewed join partitions even if this introduces an extra shuffle.
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        # Several copies of a batch of long strings are held in memory, off-heap and in Python.
        "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
        # JSON compresses about 10x, so even a small file split justifies its own task.
        "spark.sql.files.openCostInBytes": "512k",
        # Unlike the default encoding, this one has statistics for timestamp predicate pushdown.
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        # Keep the last value of a duplicate key, matching Spark's other JSON parser.
        "spark.sql.variant.allowDuplicateKeys": "true",
        # Spark's default of 200 is too high for one machine and too low for a large cluster.
        "spark.sql.shuffle.partitions": str(
            cores if is_local(spark) else max(4 * cores, 200)
        ),
        # List hourly partitions with one task per core instead of one per directory.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(max(cores, 16)),
    }
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a tuned UTC session. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("marketlake").config(
        map={
            "spark.sql.session.timeZone": "UTC",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            **(settings or {}),
        }
    )
    return apply_default_config(
        (builder.master(master) if master else builder).getOrCreate()
    )


def local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a local session with the UI disabled and the log level set to ERROR."""
    spark = build_session(
        f"local[{cores}]",
        {
            "spark.driver.memory": "4g",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            **(settings or {}),
        },
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def sql_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override SQL settings. The overrides affect all threads using the session."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> None:
    """Run independent actions concurrently to make use of idle cores.

    Waits for all actions to finish before raising the first failure.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    for future in futures:
        future.result()
