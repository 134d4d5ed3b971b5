"""Queries that build, update and extend the Gold tables."""

from pyspark.sql import DataFrame, SparkSession

from marketlake.jobs import gold
from marketlake.jobs.silver import load_files
from marketlake.operators import aggregates, gold_checks, sketches, snapshots
from marketlake.operators.flatten import flatten_quotes
from marketlake.plans.workspace import create_empty_lake, create_lake_with_silver
from marketlake.schemas import DAY_PARTITION
from marketlake.sources.datasets import read_table
from marketlake.sources.gold import (
    daily_table,
    hourly_table,
    read_snapshot,
    write_snapshot,
)
from marketlake.sources.table import store


def gold_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the snapshot table with the latest Silver row for each coin."""
    lake = create_lake_with_silver(spark, data_dir)
    gold.refresh_snapshot(spark, lake.silver, lake.gold)
    return read_snapshot(spark, lake.gold)


def gold_hourly_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the hourly price, volume and market cap aggregates per coin."""
    lake = create_lake_with_silver(spark, data_dir)
    gold.refresh_hourly(spark, lake.silver, lake.gold)
    return hourly_table(lake.gold).read(spark)


def gold_daily_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the daily price, volume and market cap aggregates per coin."""
    lake = create_lake_with_silver(spark, data_dir)
    gold.refresh_daily(spark, lake.silver, lake.gold)
    return daily_table(lake.gold).read(spark)


def gold_hourly_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load Bronze and update the hourly table, overwriting only the changed hours."""
    lake = create_lake_with_silver(spark, data_dir)
    gold.refresh_hourly(spark, lake.silver, lake.gold)
    changed_partitions = load_files(
        read_table(spark, data_dir, "bronze_files"), lake.silver
    )
    gold.update_hourly(spark, lake.silver, lake.gold, changed_partitions)
    return hourly_table(lake.gold).read(spark)


def gold_daily_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load Bronze and update the daily table, overwriting only the changed days."""
    lake = create_lake_with_silver(spark, data_dir)
    gold.refresh_daily(spark, lake.silver, lake.gold)
    changed_partitions = load_files(
        read_table(spark, data_dir, "bronze_files"), lake.silver
    )
    gold.update_daily(spark, lake.silver, lake.gold, changed_partitions)
    return daily_table(lake.gold).read(spark)


def load_impact_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a Bronze load and return the hourly Gold rows it would update, insert or delete."""
    quotes = read_table(spark, data_dir, "silver_quotes")
    return gold_checks.preview_load(quotes, read_table(spark, data_dir, "bronze_files"))


def snapshot_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert Bronze quotes into an existing snapshot and return each coin's merge action."""
    lake = create_empty_lake(spark)
    history = read_table(spark, data_dir, "silver_quotes")
    write_snapshot(snapshots.latest_snapshot(history), lake.gold)
    incoming = flatten_quotes(read_table(spark, data_dir, "bronze_files"))
    return gold.upsert_snapshot(incoming, lake.gold)


def recent_quotes_per_coin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 12 quotes for each coin."""
    return snapshots.recent_quotes(read_table(spark, data_dir, "silver_quotes"))


def end_of_day_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest snapshot as of the end of each day."""
    return snapshots.end_of_day_snapshots(read_table(spark, data_dir, "silver_quotes"))


def period_rollup_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the Gold metrics per coin and currency by day, week, month and all time."""
    return aggregates.period_rollup(read_table(spark, data_dir, "silver_quotes"))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th price percentiles per coin and day."""
    return sketches.price_quantiles(read_table(spark, data_dir, "silver_quotes"))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches and use them to estimate distinct coins and polls per day and week."""
    summaries = sketches.daily_summaries(read_table(spark, data_dir, "silver_quotes"))
    stored_summaries = store(
        summaries, create_empty_lake(spark).path("daily_summaries"), DAY_PARTITION
    )
    return sketches.distinct_counts(stored_summaries)
