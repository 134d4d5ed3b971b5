"""Queries for retention, compaction, repartitioning, deduplication and coin identity tracking."""

from pyspark.sql import DataFrame, SparkSession

from marketlake.jobs import maintenance, serving
from marketlake.jobs.gold import refresh_gold
from marketlake.operators import identity
from marketlake.plans.workspace import (
    create_empty_lake,
    create_lake_with_silver,
    unique_database_name,
)
from marketlake.sources.catalog import run_sql
from marketlake.sources.datasets import read_table
from marketlake.sources.table import store


def gold_refresh_after_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply 7-day retention to a full lake and count the remaining rows per table and day."""
    lake = create_lake_with_silver(spark, data_dir)
    database = unique_database_name()
    refresh_gold(spark, lake.silver, lake.gold)
    maintenance.apply_retention(spark, lake.silver, lake.gold, keep_days=7)
    serving.register_lake(spark, lake, database)
    return run_sql(spark, database, serving.ROWS_PER_DATE)


def silver_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact hourly Silver into a few large files per day and summarise the validated copy."""
    lake = create_lake_with_silver(spark, data_dir)
    return maintenance.compact_silver(spark, lake.silver, lake.path("silver_by_day"))


def refile_silver_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of Silver with late and mispartitioned quotes moved to their event-time hour."""
    lake = create_lake_with_silver(spark, data_dir)
    return maintenance.repartition_by_event_time(
        spark, lake.silver, lake.path("silver_refiled")
    )


def silver_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of Silver with duplicate polls removed."""
    quotes = read_table(spark, data_dir, "silver_quotes")
    return maintenance.write_deduplicated(quotes, create_empty_lake(spark).silver)


def coin_identity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each coin's symbol and name history with validity periods."""
    history = identity.identity_history(read_table(spark, data_dir, "silver_quotes"))
    return store(history, create_empty_lake(spark).path("coin_identity_history"))


def ticker_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group coins linked by shared symbols, which make symbol lookups ambiguous."""
    quote_symbols = read_table(spark, data_dir, "silver_quotes").select("id", "symbol")
    listing_symbols = read_table(spark, data_dir, "market_listings").select(
        "id", "symbol"
    )
    return identity.ticker_families(quote_symbols.unionByName(listing_symbols))
