"""Gold: hourly and daily aggregates as Parquet tables, and the snapshot as a versioned table."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.schemas import (
    DAILY_SCHEMA,
    DAY_PARTITION,
    HOUR_PARTITION,
    HOURLY_SCHEMA,
    SILVER_SCHEMA,
)
from marketlake.sources.catalog import find_databases_with_table, register_version
from marketlake.sources.files import join_path
from marketlake.sources.scratch import materialize_with_metrics
from marketlake.sources.table import Table, by_partition
from marketlake.sources.versioned import PART, VersionedTable

SNAPSHOT = "latest_snapshot"
# A rebuilt snapshot has a single part. The first merge hash-partitions it into buckets by id.
_FULL_SNAPSHOT_PART = "all"
_NUM_BUCKETS = 16


def hourly_table(gold_root: str) -> Table:
    """Return the table of hourly aggregates per coin."""
    return Table(
        join_path(gold_root, "hourly_aggregates"), HOURLY_SCHEMA, HOUR_PARTITION
    )


def daily_table(gold_root: str) -> Table:
    """Return the table of daily aggregates per coin."""
    return Table(join_path(gold_root, "daily_aggregates"), DAILY_SCHEMA, DAY_PARTITION)


def snapshot_table(gold_root: str) -> VersionedTable:
    """Return the versioned table holding the latest record for each coin."""
    return VersionedTable(join_path(gold_root, SNAPSHOT), SILVER_SCHEMA)


def read_snapshot(spark: SparkSession, gold_root: str) -> DataFrame:
    """Read the current snapshot."""
    return snapshot_table(gold_root).read(spark)


def write_snapshot(snapshot: DataFrame, gold_root: str) -> None:
    """Replace the snapshot with one file sorted by id. An interrupted write keeps the old one."""
    table = snapshot_table(gold_root)
    single_part_df = snapshot.withColumn(PART, F.lit(_FULL_SNAPSHOT_PART))
    materialized_df, metrics = materialize_with_metrics(
        single_part_df, parts=F.collect_set(PART)
    )
    old_parts = table.manifest(snapshot.sparkSession).slots
    table.publish(
        materialized_df.coalesce(1), metrics["parts"], old_parts, order=["id"]
    )
    _refresh_snapshot_views(snapshot.sparkSession, table)


def snapshot_bucket() -> Column:
    """Return the hash bucket for a row's coin id."""
    return F.pmod(F.xxhash64("id"), F.lit(_NUM_BUCKETS)).cast("string")


def write_buckets(
    snapshot: DataFrame,
    gold_root: str,
    changed_buckets: Collection[str],
    nonempty_buckets: Collection[str],
) -> None:
    """Publish the `changed_buckets` of a new full snapshot that has rows in `nonempty_buckets`."""
    table = snapshot_table(gold_root)
    if (
        changed_buckets
        and _FULL_SNAPSHOT_PART in table.manifest(snapshot.sparkSession).slots
    ):
        changed_buckets = [_FULL_SNAPSHOT_PART, *nonempty_buckets]
    if changed_buckets:
        changed_df = snapshot.withColumn(PART, snapshot_bucket()).filter(
            F.col(PART).isin(list(changed_buckets))
        )
        table.publish(
            by_partition(changed_df, [PART]),
            set(changed_buckets) & set(nonempty_buckets),
            changed_buckets,
            order=["id"],
        )
    _refresh_snapshot_views(snapshot.sparkSession, table)


def _refresh_snapshot_views(spark: SparkSession, table: VersionedTable) -> None:
    for database in find_databases_with_table(spark, SNAPSHOT, table):
        register_version(spark, database, SNAPSHOT, table)
