"""Data quality queries for the pollers, lake layers and price feed."""

from pyspark.sql import DataFrame, SparkSession

from marketlake.jobs.bronze import quarantine_files
from marketlake.jobs.maintenance import check_values
from marketlake.operators import (
    bronze_checks,
    feed_checks,
    polls,
    silver_checks,
    watchlists,
)
from marketlake.plans.workspace import create_empty_lake
from marketlake.sources.datasets import read_table


def poll_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report poll outcomes and schedule coverage per poller and hour."""
    return polls.poll_health(read_table(spark, data_dir, "api_responses"))


def bronze_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each Bronze file and quarantine those that contain no quotes."""
    files = read_table(spark, data_dir, "bronze_files")
    return quarantine_files(
        files, create_empty_lake(spark).path("quarantine", "bronze")
    )


def repeated_bronze_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate Bronze files, each with the key of the original file."""
    return bronze_checks.find_duplicate_files(
        read_table(spark, data_dir, "bronze_files")
    )


def bronze_schema_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields and JSON types in the provider's quotes, and when each was observed."""
    return bronze_checks.discover_quote_fields(
        read_table(spark, data_dir, "bronze_files")
    )


def missing_requested_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report coins that were requested but missing from the response, per day."""
    return bronze_checks.missing_requested_coins(
        read_table(spark, data_dir, "bronze_files")
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each Silver hour against the rows expected from Bronze."""
    files = read_table(spark, data_dir, "bronze_files")
    return bronze_checks.reconcile_layers(
        files, read_table(spark, data_dir, "silver_quotes")
    )


def event_time_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each Silver partition's event-time sources and count the rows outside its hour."""
    return silver_checks.audit_times(read_table(spark, data_dir, "silver_quotes"))


def silver_value_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid Silver rows and count them per day and validation rule."""
    quotes = read_table(spark, data_dir, "silver_quotes")
    return check_values(quotes, create_empty_lake(spark).path("quarantine", "silver"))


def silver_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each Silver column: null count, distinct count, minimum and maximum."""
    return silver_checks.profile_columns(read_table(spark, data_dir, "silver_quotes"))


def quote_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps longer than 15 minutes in which a coin had no valid price."""
    return feed_checks.find_quote_gaps(read_table(spark, data_dir, "silver_quotes"))


def frozen_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals of at least one hour in which a price stayed constant."""
    return feed_checks.frozen_price_runs(read_table(spark, data_dir, "silver_quotes"))


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price outliers relative to the median of neighbouring quotes."""
    return feed_checks.price_spikes(read_table(spark, data_dir, "silver_quotes"))


def provider_change_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often the provider's percentage changes disagree with the recorded prices."""
    return feed_checks.check_stated_changes(
        read_table(spark, data_dir, "silver_quotes")
    )


def stale_tracked_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each tracked coin was quoted within an hour of the latest Silver quote."""
    quotes = read_table(spark, data_dir, "silver_quotes")
    return watchlists.tracked_freshness(
        quotes, read_table(spark, data_dir, "watchlists")
    )
