"""End-to-end jobs that span Bronze, Silver and Gold."""

import datetime as dt
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField

from marketlake.jobs.bronze import land_responses
from marketlake.jobs.gold import SnapshotBaseline, build_snapshot_baseline, update_gold
from marketlake.jobs.serving import (
    DAILY_REPORT,
    DEFAULT_DATABASE,
    refresh_catalog,
    register_lake,
    serving_databases,
)
from marketlake.jobs.silver import (
    HourlyLoadResult,
    catch_up,
    load_files,
    load_previous_hour,
)
from marketlake.operators.envelopes import DEFAULT_SETTINGS, EnvelopeSettings
from marketlake.operators.schedule import with_first_seen_run, with_previous_hour
from marketlake.schemas import HOUR_PARTITION
from marketlake.sources.bronze import (
    to_json_lines,
    list_hours,
    publish_packed,
    read_bronze,
)
from marketlake.sources.catalog import run_sql
from marketlake.sources.files import Partition, partition_path, staging_folder
from marketlake.sources.layout import Lake
from marketlake.sources.table import by_partition


def run_lake(
    responses: DataFrame,
    lake_root: str,
    database: str = DEFAULT_DATABASE,
    settings: EnvelopeSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Load responses into Bronze, Silver and Gold, update the catalog and return the daily report.

    The lake may be empty or contain earlier polls; only the hours these responses cover are loaded.
    """
    spark = responses.sparkSession
    lake = Lake(lake_root)
    landed_df = land_responses(responses, lake.bronze, settings)
    hours = landed_df.select(*HOUR_PARTITION).distinct().collect()
    changed = load_files(read_bronze(spark, lake.bronze, hours), lake.silver)
    _propagate_changes(spark, lake, changed)
    if database not in serving_databases(spark, lake):
        register_lake(spark, lake, database)
    return run_sql(spark, database, DAILY_REPORT)


def run_hour(
    spark: SparkSession,
    lake_root: str,
    run_at: dt.datetime,
    further: Sequence[StructField] = (),
    history: SnapshotBaseline | None = None,
) -> HourlyLoadResult:
    """Run the hourly incremental job: load the hour before `run_at` into Silver and update Gold.

    If the lake is registered, the changed partitions are refreshed in the catalog. The job reads
    one Bronze hour and one Silver day regardless of history size, and is a no-op if the load
    produces no rows. After a failure, retry with the same `run_at`.

    A coin is looked up in the rest of Silver, or in the `history` baseline shared across runs,
    only if the load removes its snapshot row.
    """
    lake = Lake(lake_root)
    result = load_previous_hour(spark, lake.bronze, lake.silver, run_at, further)
    if result.reason is None:
        _propagate_changes(
            spark, lake, [(result.ingest_date, result.ingest_hour)], history
        )
    return result


def build_baseline_for_runs(runs: DataFrame, lake_root: str) -> SnapshotBaseline:
    """Build a snapshot baseline that treats the hours targeted by `runs` as mutable."""
    target_hours = with_previous_hour(runs).select(*HOUR_PARTITION).distinct().collect()
    return build_snapshot_baseline(
        runs.sparkSession, Lake(lake_root).silver, target_hours
    )


def replay_runs(
    runs: DataFrame,
    archive: DataFrame,
    lake_root: str,
    history: SnapshotBaseline | None = None,
) -> Iterator[tuple[int, HourlyLoadResult]]:
    """Replay past scheduled runs in order, yielding each run's ID and result.

    Before each run, the files visible to it are restored from `archive` to Bronze, so at each
    yield the lake reflects its state just after that run. See also `build_baseline_for_runs`.
    """
    spark = runs.sparkSession
    lake = Lake(lake_root)
    partition_cols = ["run_id", *HOUR_PARTITION]
    with staging_folder(spark, lake.bronze) as staging:
        lines = to_json_lines(with_first_seen_run(archive, runs), "run_id")
        by_partition(lines, partition_cols).write.partitionBy(*partition_cols).text(
            staging, compression="none"
        )
        for run in runs.orderBy("run_at", "run_id").toArrow().to_pylist():
            publish_packed(
                spark,
                partition_path(staging, partition_cols, (run["run_id"],)),
                lake.bronze,
            )
            yield run["run_id"], run_hour(
                spark, lake_root, run["run_at"], history=history
            )


def catch_up_lake(
    runs: DataFrame,
    lake_root: str,
    since: dt.date = dt.date.min,
    further: Sequence[StructField] = (),
) -> DataFrame:
    """Reload the hours that the scheduled `runs` left incomplete, update Gold and return a report.

    Only Bronze partitions dated on or after `since` are read. If the lake is registered, the
    changed partitions are refreshed in the catalog.
    """
    spark, lake = runs.sparkSession, Lake(lake_root)
    hours = list_hours(spark, lake.bronze)
    recent = [
        (date, hour)
        for date, hour in hours
        if date and hour and date >= since.isoformat()
    ]
    report = catch_up(
        runs, read_bronze(spark, lake.bronze, recent), lake.silver, further
    )
    if reloaded := report.select(*HOUR_PARTITION).collect():
        _propagate_changes(spark, lake, reloaded)
    return report


def _propagate_changes(
    spark: SparkSession,
    lake: Lake,
    changed: Sequence[Partition],
    history: SnapshotBaseline | None = None,
) -> None:
    update_gold(spark, lake.silver, lake.gold, changed, history)
    refresh_catalog(spark, lake, changed)
