"""Queries that ingest API responses into Bronze and load Bronze into Silver."""

from pyspark.sql import DataFrame, SparkSession

from marketlake.jobs import bronze, silver
from marketlake.operators.schedule import missed_by_trigger_delay, plan_loads
from marketlake.operators.watchlists import plan_requests
from marketlake.plans.workspace import (
    create_empty_lake,
    create_lake_with_bronze,
    create_lake_with_silver,
)
from marketlake.sources.datasets import read_table
from marketlake.sources.silver import silver_table


def poll_request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the fewest single-page provider requests that cover all watchlists."""
    return plan_requests(read_table(spark, data_dir, "watchlists"))


def land_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each valid response as a Bronze envelope and return its receipt."""
    responses = read_table(spark, data_dir, "api_responses")
    return bronze.land_responses(responses, create_empty_lake(spark).bronze)


def quote_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the responses and trace each stored quote to its receipt, response and poller."""
    lake = create_empty_lake(spark)
    bronze.land_responses(read_table(spark, data_dir, "api_responses"), lake.bronze)
    return bronze.quote_lineage(spark, lake.bronze)


def pack_quotes_into_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild Bronze envelopes from flattened quotes and list each poll's coins."""
    quotes = read_table(spark, data_dir, "silver_quotes")
    return bronze.restore_bronze(quotes, create_empty_lake(spark).bronze)


def plan_hourly_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target hour of each hourly trigger run and whether it starts a load."""
    runs = read_table(spark, data_dir, "trigger_runs")
    return plan_loads(runs, read_table(spark, data_dir, "bronze_files"))


def load_delay_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files and hours that would be missed per day under several trigger delays."""
    return missed_by_trigger_delay(read_table(spark, data_dir, "bronze_files"))


def bronze_to_silver_hour(
    spark: SparkSession, data_dir: str, date: str = "2024-03-01", hour: str = "07"
) -> DataFrame:
    """Load one Bronze hour into an empty Silver table and return the written partition."""
    lake = create_lake_with_bronze(spark, data_dir)
    silver.load_hour(spark, lake.bronze, lake.silver, date, hour)
    return silver_table(lake.silver).read(spark)


def bronze_to_silver_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill Silver from all of Bronze in resumable batches and return the resulting table."""
    lake = create_lake_with_bronze(spark, data_dir)
    silver.backfill(spark, lake.bronze, lake.silver)
    return silver_table(lake.silver).read(spark)


def scheduled_silver_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver by replaying the hourly trigger runs on the files available at each run."""
    lake = create_empty_lake(spark)
    runs = read_table(spark, data_dir, "trigger_runs")
    silver.run_schedule(runs, read_table(spark, data_dir, "bronze_files"), lake.silver)
    return silver_table(lake.silver).read(spark)


def silver_partition_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load Bronze into an existing Silver table, overwriting only partitions that receive rows."""
    lake = create_lake_with_silver(spark, data_dir)
    silver.load_files(read_table(spark, data_dir, "bronze_files"), lake.silver)
    return silver_table(lake.silver).read(spark)


def late_file_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled loads, then reload and report the hours with missed files."""
    lake = create_empty_lake(spark)
    runs = read_table(spark, data_dir, "trigger_runs")
    files = read_table(spark, data_dir, "bronze_files")
    silver.run_schedule(runs, files, lake.silver)
    return silver.catch_up(runs, files, lake.silver)
