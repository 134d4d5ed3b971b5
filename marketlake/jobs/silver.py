"""Jobs that load Bronze into Silver.

Each load overwrites only the partitions it has rows for, so loads are idempotent.
"""

import datetime as dt
import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from marketlake.functions.time import HOUR
from marketlake.operators import schedule
from marketlake.operators.flatten import flatten_quotes
from marketlake.schemas import HOUR_PARTITION, STRING, struct_of
from marketlake.sources.bronze import list_hours, read_bronze
from marketlake.sources.files import (
    Partition,
    has_files,
    join_path,
    list_partitions,
    partition_path,
)
from marketlake.sources.scratch import materialize, materialize_with_metrics
from marketlake.sources.silver import silver_table
from marketlake.sources.table import Table, in_partitions

HOURS_PER_STEP = 24

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class HourlyLoadResult:
    """Result of a scheduled hourly run, with status `loaded` or `skipped`.

    If Silver did not change, `reason` is `raw_partition_missing` or `no_quotes`.
    """

    ingest_date: str
    ingest_hour: str
    status: str
    reason: str | None = None


def load_files(
    files: DataFrame, silver_root: str, further: Sequence[StructField] = ()
) -> list[Partition]:
    """Load Bronze files into Silver and return the partitions overwritten or added.

    `files` must cover complete hourly partitions. `further` lists extra fields of the provider's
    quotes to include in those partitions.
    """
    return silver_table(silver_root).replace_partitions(
        flatten_quotes(files, further=further)
    )


def load_missing_hours(
    spark: SparkSession,
    bronze_root: str,
    silver_root: str,
    further: Sequence[StructField] = (),
) -> list[Partition]:
    """Load the Bronze partitions missing from Silver, leaving existing Silver files untouched."""
    loaded = set(list_partitions(spark, silver_root, HOUR_PARTITION))
    missing = [hour for hour in list_hours(spark, bronze_root) if hour not in loaded]
    return load_files(read_bronze(spark, bronze_root, missing), silver_root, further)


def load_hour(
    spark: SparkSession, bronze_root: str, silver_root: str, date: str, hour: str
) -> list[Partition]:
    """Load one Bronze partition. If it is missing or empty, nothing is written."""
    if not _hour_has_files(spark, bronze_root, (date, hour)):
        _log.info("%s has no files for %s hour %s", bronze_root, date, hour)
        return []
    return load_files(read_bronze(spark, bronze_root, [(date, hour)]), silver_root)


def load_previous_hour(
    spark: SparkSession,
    bronze_root: str,
    silver_root: str,
    run_at: dt.datetime,
    further: Sequence[StructField] = (),
) -> HourlyLoadResult:
    """Load the UTC hour before `run_at` if it has any files. Called by the hourly scheduler."""
    if run_at.tzinfo is None:
        raise ValueError("run_at needs a time zone")
    target_time = run_at.astimezone(dt.UTC) - HOUR
    partition = (f"{target_time:%Y-%m-%d}", f"{target_time:%H}")
    if not _hour_has_files(spark, bronze_root, partition):
        return HourlyLoadResult(*partition, "skipped", "raw_partition_missing")
    changed = load_files(
        read_bronze(spark, bronze_root, [partition]), silver_root, further
    )
    return HourlyLoadResult(*partition, "loaded", None if changed else "no_quotes")


def backfill(
    spark: SparkSession,
    bronze_root: str,
    silver_root: str,
    hours_per_step: int = HOURS_PER_STEP,
    name: str = "initial",
) -> list[Partition]:
    """Load and return the Bronze partitions still pending for the backfill called `name`.

    Each step loads its hours in one Spark job and then checkpoints its progress. A step that is
    interrupted between the two is simply rerun. Use a new `name` to reload everything.
    """
    if hours_per_step < 1:
        raise ValueError("hours_per_step must be at least 1")
    state_table = Table(
        join_path(silver_root, "_state", "backfills", name),
        struct_of(**dict.fromkeys(HOUR_PARTITION, STRING)),
    )
    completed = {tuple(row) for row in state_table.read(spark).collect()}
    pending = [hour for hour in list_hours(spark, bronze_root) if hour not in completed]
    _log.info(
        "backfill %s: %d hours finished, %d to load", name, len(completed), len(pending)
    )
    for start in range(0, len(pending), hours_per_step):
        hours = pending[start : start + hours_per_step]
        load_files(read_bronze(spark, bronze_root, hours), silver_root)
        entries = F.array(
            *(F.struct(*map(F.lit, hour)).cast(state_table.schema) for hour in hours)
        )
        state_table.append(spark.range(1, numPartitions=1).select(F.inline(entries)))
    return pending


def run_schedule(
    runs: DataFrame, files: DataFrame, silver_root: str
) -> list[Partition]:
    """Apply the scheduled `runs` to Silver and return the partitions loaded.

    Runs for different hours are independent, so they are batched by attempt: all first attempts
    load in one Spark job, then all second attempts overwrite their partitions, and so on. Runs
    that find no files are skipped.
    """
    attempts_df, metrics = materialize_with_metrics(
        schedule.with_attempt(runs), most=F.max("attempt")
    )
    loaded = set()
    for attempt in range(1, (metrics["most"] or 0) + 1):
        scheduled_df = schedule.with_last_run(
            files, attempts_df.filter(F.col("attempt") == attempt)
        )
        loaded.update(
            load_files(scheduled_df.filter(schedule.landed_in_time()), silver_root)
        )
    return sorted(loaded)


def catch_up(
    runs: DataFrame,
    files: DataFrame,
    silver_root: str,
    further: Sequence[StructField] = (),
) -> DataFrame:
    """Reload hours with files that no run processed, and report row counts before and after."""
    scheduled_df = schedule.with_last_run(files, runs)
    missed_df = materialize(schedule.missed_hours(scheduled_df))
    partition_filter = in_partitions(
        HOUR_PARTITION, missed_df.select(*HOUR_PARTITION).collect()
    )
    load_files(files.filter(partition_filter), silver_root, further)
    row_counts = schedule.count_loaded_and_total_rows(
        scheduled_df.filter(partition_filter)
    )
    return materialize(missed_df.join(row_counts, list(HOUR_PARTITION)))


def _hour_has_files(spark: SparkSession, bronze_root: str, folder: Partition) -> bool:
    return has_files(spark, partition_path(bronze_root, HOUR_PARTITION, folder))
