"""Jobs that build the Gold tables from Silver, by full refresh or incremental update."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import aggregates
from marketlake.operators.gold_checks import compare_hourly
from marketlake.operators.joins import prepare_join_side
from marketlake.operators.snapshots import (
    SNAPSHOT_REQUIRED_COLUMNS,
    latest_snapshot,
    merge_snapshot,
)
from marketlake.schemas import HOUR_PARTITION, require_columns
from marketlake.session import run_concurrently
from marketlake.sources.files import Partition
from marketlake.sources.gold import (
    daily_table,
    hourly_table,
    read_snapshot,
    snapshot_bucket,
    write_buckets,
    write_snapshot,
)
from marketlake.sources.scratch import materialize, materialize_with_metrics
from marketlake.sources.silver import read_silver, read_silver_partitions, silver_table
from marketlake.sources.table import in_partitions

_INTEGER_PATTERN = re.compile(r"\s*[+-]?\d+\s*", re.ASCII)


@dataclass(frozen=True)
class SnapshotBaseline:
    """Snapshot input that avoids a full Silver scan, valid while loads replace only `open_hours`.

    Other partitions contribute only each coin's latest row (`newest`), so they are not rescanned.
    """

    silver_root: str
    open_hours: Sequence[Partition]
    newest: DataFrame

    def read(self, spark: SparkSession) -> DataFrame:
        """Return rows that produce the same `latest_snapshot` as the full current Silver table."""
        open_quotes = read_silver_partitions(spark, self.silver_root, self.open_hours)
        return self.newest.unionByName(open_quotes)


def build_snapshot_baseline(
    spark: SparkSession, silver_root: str, open_hours: Sequence[Partition]
) -> SnapshotBaseline:
    """Materialize the latest rows outside `open_hours`, for a refresh and loads of those hours."""
    is_open = in_partitions(HOUR_PARTITION, open_hours)
    closed_quotes = silver_table(silver_root).read(spark).filter(~is_open)
    return SnapshotBaseline(
        silver_root, open_hours, materialize(latest_snapshot(closed_quotes))
    )


def refresh_snapshot(spark: SparkSession, silver_root: str, gold_root: str) -> None:
    """Rebuild the latest snapshot from all of Silver."""
    write_snapshot(latest_snapshot(read_silver(spark, silver_root)), gold_root)


def refresh_hourly(spark: SparkSession, silver_root: str, gold_root: str) -> None:
    """Rebuild the hourly table, dropping hours that are no longer in Silver."""
    hourly_table(gold_root).replace(
        aggregates.hourly_aggregates(read_silver(spark, silver_root))
    )


def refresh_daily(spark: SparkSession, silver_root: str, gold_root: str) -> None:
    """Rebuild the daily table, dropping days that are no longer in Silver."""
    daily_table(gold_root).replace(
        aggregates.daily_aggregates(read_silver(spark, silver_root))
    )


def refresh_gold(
    spark: SparkSession,
    silver_root: str,
    gold_root: str,
    history: SnapshotBaseline | None = None,
) -> None:
    """Validate the required columns of all three tables, then rebuild them.

    The hourly and daily tables share one scan of Silver. The snapshot needs a second scan unless
    `history` is provided.
    """
    required_cols = dict.fromkeys(
        [*SNAPSHOT_REQUIRED_COLUMNS, *aggregates.HOURLY_INPUT_COLUMNS]
    )
    silver = require_columns(read_silver(spark, silver_root), required_cols)
    quotes = history.read(spark) if history else silver

    def refresh_aggregates() -> None:
        totals = materialize(aggregates.hour_totals(silver))
        run_concurrently(
            spark,
            lambda: hourly_table(gold_root).replace(
                aggregates.hourly_from_totals(totals)
            ),
            lambda: daily_table(gold_root).replace(
                aggregates.daily_from_totals(totals)
            ),
        )

    run_concurrently(
        spark,
        refresh_aggregates,
        lambda: write_snapshot(latest_snapshot(quotes), gold_root),
    )


def affected_hourly_partitions(changed: Sequence[Partition]) -> list[Partition]:
    """Return the hourly Gold partitions that depend on the `changed` Silver partitions."""
    valid_partitions = (
        (date, hour)
        for date, hour in changed
        if date and _INTEGER_PATTERN.fullmatch(hour or "")
    )
    return sorted({(date, int(hour)) for date, hour in valid_partitions})


def affected_daily_partitions(changed: Sequence[Partition]) -> list[Partition]:
    """Return the daily Gold partitions that depend on the `changed` Silver partitions."""
    return sorted({(date,) for date, _ in changed if date})


def update_hourly(
    spark: SparkSession, silver_root: str, gold_root: str, changed: Sequence[Partition]
) -> None:
    """Overwrite only the hourly Gold partitions affected by a load's `changed` Silver partitions.

    Each hour is recomputed from all equivalent partition values, such as `07` and `7`.
    """
    hours = affected_hourly_partitions(changed)
    quotes = read_silver_partitions(spark, silver_root, [(date,) for date, _ in hours])
    normalized = quotes.withColumn("ingest_hour", F.col("ingest_hour").try_cast("int"))
    hourly = aggregates.hourly_aggregates(
        normalized.filter(in_partitions(HOUR_PARTITION, hours))
    )
    hourly_table(gold_root).rewrite(hourly, hours)


def update_daily(
    spark: SparkSession, silver_root: str, gold_root: str, changed: Sequence[Partition]
) -> None:
    """Recompute only the Gold days with `changed` Silver partitions, each from all its hours."""
    days = affected_daily_partitions(changed)
    daily = aggregates.daily_aggregates(
        read_silver_partitions(spark, silver_root, days)
    )
    daily_table(gold_root).rewrite(daily, days)


def update_gold(
    spark: SparkSession,
    silver_root: str,
    gold_root: str,
    changed: Sequence[Partition],
    history: SnapshotBaseline | None = None,
) -> None:
    """Update all three tables for the `changed` partitions. The result matches a full refresh."""
    run_concurrently(
        spark,
        lambda: update_hourly(spark, silver_root, gold_root, changed),
        lambda: update_daily(spark, silver_root, gold_root, changed),
        lambda: update_snapshot(spark, silver_root, gold_root, changed, history),
    )


def update_snapshot(
    spark: SparkSession,
    silver_root: str,
    gold_root: str,
    changed: Sequence[Partition],
    history: SnapshotBaseline | None = None,
) -> None:
    """Merge the `changed` Silver partitions into the snapshot.

    Other partitions are read only for coins whose snapshot row was deleted by the load. If
    `history` is provided, that read is limited to its open hours.
    """
    if history and (closed_partitions := set(changed) - set(history.open_hours)):
        raise ValueError(
            f"{list(closed_partitions)} changed, which the history holds as settled"
        )
    updates = read_silver_partitions(spark, silver_root, changed)
    is_replaced = in_partitions(HOUR_PARTITION, changed)
    merged, buckets = _materialize_with_bucket_stats(
        merge_snapshot(read_snapshot(spark, gold_root), updates, is_replaced)
    )
    if buckets["withdrawn"]:
        is_withdrawn = F.col("merge_action") == "withdrawn"
        coin_ids = prepare_join_side(merged.filter(is_withdrawn).select("id"))
        quotes = (
            (history or silver_table(silver_root))
            .read(spark)
            .join(coin_ids, "id", "left_semi")
        )
        recomputed = latest_snapshot(quotes).withColumn(
            "merge_action", F.lit("updated")
        )
        merged, final_buckets = _materialize_with_bucket_stats(
            merged.filter(~is_withdrawn).unionByName(recomputed)
        )
        buckets["filled"] = final_buckets["filled"]
    write_buckets(
        merged.drop("merge_action"), gold_root, buckets["changed"], buckets["filled"]
    )


def upsert_snapshot(updates: DataFrame, gold_root: str) -> DataFrame:
    """Upsert new Silver rows into the snapshot, and return it with each row's `merge_action`.

    Silver's history is not read, and only buckets with a changed coin are written. The upsert is
    idempotent, and an interrupted run leaves the previous snapshot intact.
    """
    existing = read_snapshot(updates.sparkSession, gold_root)
    merged, buckets = _materialize_with_bucket_stats(merge_snapshot(existing, updates))
    write_buckets(
        merged.drop("merge_action"), gold_root, buckets["changed"], buckets["filled"]
    )
    return merged


def audit_hourly(spark: SparkSession, silver_root: str, gold_root: str) -> DataFrame:
    """Return the hourly table rows that a full refresh would update, insert or delete."""
    expected = aggregates.hourly_aggregates(read_silver(spark, silver_root))
    return compare_hourly(hourly_table(gold_root).read(spark), expected)


def _materialize_with_bucket_stats(merged: DataFrame) -> tuple[DataFrame, dict]:
    """Materialize a merged snapshot and collect its `filled`, `changed` and `withdrawn` buckets."""
    action = F.col("merge_action")
    bucket = snapshot_bucket()
    return materialize_with_metrics(
        merged,
        filled=F.collect_set(bucket),
        changed=F.collect_set(F.when(action != "kept", bucket)),
        withdrawn=F.collect_set(F.when(action == "withdrawn", bucket)),
    )
