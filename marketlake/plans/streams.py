"""Queries that run a stream over all available input and return its output table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators.bronze_checks import folder_inventory
from marketlake.plans.workspace import create_empty_lake, create_lake_with_bronze
from marketlake.schemas import HOURLY_SCHEMA
from marketlake.sources.bronze import read_bronze, stream_bronze
from marketlake.sources.datasets import read_table, stream_table
from marketlake.sources.gold import daily_table, hourly_table, read_snapshot
from marketlake.sources.silver import silver_table
from marketlake.streaming import alerts, hourly_windows, layers, polls
from marketlake.streaming.runner import StreamConfig, await_streams


def stream_land_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream responses into Bronze and summarise each partition."""
    lake = create_empty_lake(spark)
    responses = stream_table(spark, data_dir, "api_responses")
    config = StreamConfig(lake.checkpoint("bronze"))
    layers.start_bronze_stream(responses, lake.bronze, config).awaitTermination()
    return folder_inventory(read_bronze(spark, lake.bronze))


def stream_bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream Bronze files into Silver and return the stored rows."""
    lake = create_lake_with_bronze(spark, data_dir)
    bronze_df = stream_bronze(spark, lake.bronze)
    config = StreamConfig(lake.checkpoint("silver"))
    layers.start_silver_stream(bronze_df, lake.silver, config).awaitTermination()
    return silver_table(lake.silver).read(spark)


def stream_gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream Bronze files through Silver to Gold and return the hourly and daily aggregates."""
    lake = create_lake_with_bronze(spark, data_dir)
    await_streams(layers.start_lake_streams(spark, lake))
    hourly_df = hourly_table(lake.gold).read(spark).withColumn("grain", F.lit("hour"))
    daily_df = daily_table(lake.gold).read(spark).withColumn("grain", F.lit("day"))
    return hourly_df.unionByName(daily_df, allowMissingColumns=True).select(
        "grain", *HOURLY_SCHEMA.names
    )


def stream_hourly_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream Bronze files in arrival order and return the aggregates of closed hourly windows."""
    lake = create_empty_lake(spark)
    bronze_df = read_table(spark, data_dir, "bronze_files")
    table = hourly_windows.closed_hours_table(lake.path("closed_hours"))
    hourly_windows.replay_closed_hours(
        bronze_df, table.path, lake.checkpoint("closed_hours")
    )
    return table.read(spark).drop(*table.partition_by)


def stream_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream quotes into the latest snapshot table and return it."""
    lake = create_empty_lake(spark)
    quotes = stream_table(spark, data_dir, "silver_quotes")
    config = StreamConfig(lake.checkpoint("snapshot"))
    layers.start_snapshot_stream(quotes, lake.gold, config).awaitTermination()
    return read_snapshot(spark, lake.gold)


def stream_deduplicate_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream responses into a deduplicated poll table and return each poll with its body size."""
    lake = create_empty_lake(spark)
    responses = stream_table(spark, data_dir, "api_responses")
    table = polls.poll_table(lake.path("polls"))
    config = StreamConfig(lake.checkpoint("polls"))
    polls.start_distinct_poll_stream(responses, table.path, config).awaitTermination()
    polls_df = table.read(spark).withColumn(
        "body_bytes", F.octet_length("body").cast("long")
    )
    return polls_df.select(
        "watchlist_id", "fetched_at", "http_status", "vs_currency", "body_bytes"
    )


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream quotes and return the one-hour sliding windows with a price range above 5%."""
    lake = create_empty_lake(spark)
    quotes = stream_table(spark, data_dir, "silver_quotes")
    table = alerts.alert_table(lake.path("alerts"))
    config = StreamConfig(lake.checkpoint("alerts"))
    alerts.start_alert_stream(quotes, table.path, config).awaitTermination()
    return table.read(spark).drop(*table.partition_by)


def stream_poll_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream responses and return each poller's outages."""
    lake = create_empty_lake(spark)
    responses = stream_table(spark, data_dir, "api_responses")
    table = polls.outage_table(lake.path("outages"))
    config = StreamConfig(lake.checkpoint("outages"))
    polls.start_outage_stream(responses, table.path, config).awaitTermination()
    return table.read(spark).drop(*table.partition_by)
