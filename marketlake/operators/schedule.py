"""Load planning and missed-file detection for the hourly schedule.

Each scheduled run targets the previous UTC hour and reads the files that have landed in that
hour's Bronze partition by the time it runs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.time import (
    HOUR,
    MINUTE,
    hour_partition,
    to_micros,
    micros_between,
    shift_timestamp,
)
from marketlake.operators.envelopes import folder_key
from marketlake.operators.flatten import envelope_coin_ids, with_envelope
from marketlake.operators.joins import prepare_join_side
from marketlake.operators.quote_time import filed_time
from marketlake.schemas import HOUR_PARTITION
from marketlake.sources.layout import BRONZE_PREFIX

_PARTITION_COLUMNS = list(HOUR_PARTITION)


def with_previous_hour(runs: DataFrame) -> DataFrame:
    """Add the `ingest_date` and `ingest_hour` that each run targets."""
    return runs.withColumns(hour_partition(shift_timestamp("run_at", -HOUR)))


def with_attempt(runs: DataFrame) -> DataFrame:
    """Add each run's target partition, and its 1-based `attempt` and `previous_run_at` for it."""
    attempt_window = Window.partitionBy(*_PARTITION_COLUMNS).orderBy("run_at", "run_id")
    window_exprs = {"attempt": F.row_number(), "previous_run_at": F.lag("run_at")}
    return with_previous_hour(runs).withColumns(
        {k: v.over(attempt_window) for k, v in window_exprs.items()}
    )


def with_first_seen_run(files: DataFrame, runs: DataFrame) -> DataFrame:
    """Add the `run_id` of the first run to load each file, dropping files that no run loads."""
    is_new = F.coalesce(F.col("landed_at") > F.col("previous_run_at"), F.lit(True))
    loaded_files = files.join(
        prepare_join_side(with_attempt(runs)), _PARTITION_COLUMNS
    ).filter(landed_in_time() & is_new)
    return loaded_files.select(*files.columns, "run_id")


def plan_loads(
    runs: DataFrame, files: DataFrame, key_prefix: str = BRONZE_PREFIX
) -> DataFrame:
    """Mark each run as started, or as skipped if no file has landed in its partition yet."""
    first_arrivals = files.groupBy(*_PARTITION_COLUMNS).agg(
        F.min("landed_at").alias("landed_at")
    )
    is_skipped = ~landed_in_time()
    return (
        with_previous_hour(runs)
        .join(first_arrivals, _PARTITION_COLUMNS, "left")
        .select(
            "run_id",
            *_PARTITION_COLUMNS,
            F.when(is_skipped, "skipped").otherwise("started").alias("status"),
            F.when(is_skipped, "raw_partition_missing").alias("reason"),
            F.when(is_skipped, folder_key(key_prefix)).alias("prefix"),
        )
    )


def with_last_run(files: DataFrame, runs: DataFrame) -> DataFrame:
    """Add the latest `run_at` for each file's partition, or null if it had no runs."""
    last_runs = (
        with_previous_hour(runs)
        .groupBy(*_PARTITION_COLUMNS)
        .agg(F.max("run_at").alias("run_at"))
    )
    return files.join(prepare_join_side(last_runs), _PARTITION_COLUMNS, "left")


def landed_in_time() -> Column:
    """Return whether a file had landed by `run_at`. Never null."""
    return F.coalesce(F.col("landed_at") <= F.col("run_at"), F.lit(False))


def missed_hours(files: DataFrame) -> DataFrame:
    """Find partitions containing files that no run loaded, along with the reason.

    Expects the output of `with_last_run`. Does not read file contents.
    """
    is_missed = ~landed_in_time()
    reason = (
        F.when(F.max("run_at").isNull(), "no_run")
        .when(F.bool_and(is_missed), "skipped")
        .otherwise("late_files")
    )
    return (
        files.groupBy(*_PARTITION_COLUMNS)
        .agg(
            reason.alias("reason"),
            F.count_if(is_missed).alias("missed_files"),
            F.max(F.when(is_missed, F.col("landed_at"))).alias("last_landed_at"),
        )
        .filter(F.col("missed_files") > 0)
    )


def count_loaded_and_total_rows(files: DataFrame) -> DataFrame:
    """Count loaded and total Silver rows per partition from the output of `with_last_run`."""
    row_count = F.coalesce(F.array_size(envelope_coin_ids()), F.lit(0))
    return (
        with_envelope(files, ["id"])
        .groupBy(*_PARTITION_COLUMNS)
        .agg(
            F.sum(F.when(landed_in_time(), row_count).otherwise(0)).alias(
                "rows_before"
            ),
            F.sum(row_count).alias("rows_after"),
        )
    )


def missed_by_trigger_delay(
    files: DataFrame, wait_minutes: Sequence[int] = (0, 5, 15, 60, 240)
) -> DataFrame:
    """Count files missed per date if the trigger fired `wait_minutes` after each hour ended.

    Invalid hour partitions are excluded because no run ever targets them.
    """
    arrival_delay = micros_between(shift_timestamp(filed_time(), HOUR), "landed_at")
    missed_counts = (
        F.count_if(F.col("delay") > to_micros(wait * MINUTE)) for wait in wait_minutes
    )
    return (
        files.select(*_PARTITION_COLUMNS, arrival_delay.alias("delay"))
        .filter(filed_time().isNotNull())
        .groupBy(*_PARTITION_COLUMNS)
        .agg(
            F.count("*").alias("files"),
            F.map_from_arrays(F.lit(list(wait_minutes)), F.array(*missed_counts)).alias(
                "missed"
            ),
        )
        .select(
            "ingest_date", "files", F.explode("missed").alias("wait_minutes", "missed")
        )
        .groupBy("ingest_date", "wait_minutes")
        .agg(
            F.count("*").alias("hour_count"),
            F.count_if(F.col("missed") > 0).alias("incomplete_hours"),
            F.sum("files").alias("file_count"),
            F.sum("missed").alias("missed_files"),
        )
    )
