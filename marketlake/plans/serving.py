"""Queries that run SQL against Silver and the three Gold tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.jobs import serving
from marketlake.jobs.gold import refresh_gold
from marketlake.jobs.silver import load_missing_hours
from marketlake.jobs.whole_lake import build_baseline_for_runs, replay_runs, run_lake
from marketlake.plans.workspace import (
    create_empty_lake,
    create_lake_with_silver,
    unique_database_name,
)
from marketlake.schemas import (
    BOOLEAN,
    DOUBLE,
    HOUR_PARTITION,
    LONG,
    SILVER_SCHEMA,
    STRING,
    struct_of,
)
from marketlake.sources.bronze import append_contents
from marketlake.sources.catalog import refresh_partitions, run_sql
from marketlake.sources.datasets import read_table
from marketlake.sources.silver import silver_table
from marketlake.sources.table import Table

_CYCLE_REPORT_SCHEMA = struct_of(
    run_id=LONG,
    ingest_date=STRING,
    id=STRING,
    symbol=STRING,
    hour_count=LONG,
    hour_avg_price=DOUBLE,
    day_count=LONG,
    day_avg_price=DOUBLE,
    latest_price=DOUBLE,
)


def responses_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end, from API responses to a daily report on the registered tables."""
    responses = read_table(spark, data_dir, "api_responses")
    return run_lake(responses, create_empty_lake(spark).root, unique_database_name())


def hourly_lake_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hourly pipeline for each trigger run and report SQL results for its hour and day."""
    lake = create_lake_with_silver(spark, data_dir)
    database = unique_database_name()
    runs, files = (
        read_table(spark, data_dir, name) for name in ("trigger_runs", "bronze_files")
    )
    baseline = build_baseline_for_runs(runs, lake.root)
    refresh_gold(spark, lake.silver, lake.gold, baseline)
    serving.register_lake(spark, lake, database)
    reports = Table(lake.path("reports"), _CYCLE_REPORT_SCHEMA)
    for run_id, load in replay_runs(runs, files, lake.root, baseline):
        parameters = {"date": load.ingest_date, "hour": int(load.ingest_hour)}
        run_report = run_sql(spark, database, serving.HOUR_AND_DAY, parameters)
        reports.append(run_report.withColumn("run_id", F.lit(run_id).cast("long")))
    return reports.read(spark)


def silver_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load new hours with three extra provider fields, then query old and new rows through SQL."""
    lake = create_lake_with_silver(spark, data_dir)
    database = unique_database_name()
    serving.register_silver(spark, lake, database)
    append_contents(read_table(spark, data_dir, "bronze_files"), lake.bronze)
    extra_fields = struct_of(
        circulating_supply=DOUBLE, last_updated=STRING, verified=BOOLEAN
    )
    loaded_partitions = load_missing_hours(
        spark, lake.bronze, lake.silver, extra_fields
    )
    refresh_partitions(
        spark, database, "silver", silver_table(lake.silver), loaded_partitions
    )
    base_columns = (
        "ingest_ts_utc",
        *HOUR_PARTITION,
        "vs_currency",
        "id",
        "current_price",
        "market_cap",
    )
    # If no new hours were loaded, no file has the extra fields, so `to` fills them with nulls.
    output_schema = struct_of(
        [SILVER_SCHEMA[name] for name in base_columns], extra_fields
    )
    return run_sql(spark, database, "SELECT * FROM silver").to(output_schema)


def adhoc_sql(
    spark: SparkSession,
    data_dir: str,
    statement: str = serving.DISTANCE_FROM_HIGH,
    parameters: dict | None = None,
) -> DataFrame:
    """Run SQL against Silver and Gold. Defaults to each coin's price as a fraction of its high.

    The four tables are registered as views, so only those the statement references are computed.
    To query a persisted lake, see `serving.register_lake` and `catalog.run_sql`.
    """
    quotes = read_table(spark, data_dir, "silver_quotes")
    return serving.query_quotes(quotes, statement, parameters)


def catalog_lake_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lake, register it in the catalog and count each table's rows per partition."""
    lake = create_lake_with_silver(spark, data_dir)
    database = unique_database_name()
    refresh_gold(spark, lake.silver, lake.gold)
    serving.register_lake(spark, lake, database)
    return run_sql(spark, database, serving.ROWS_PER_PARTITION)


def sql_coin_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin's latest price and historical coverage using a single SQL statement."""
    return adhoc_sql(spark, data_dir, serving.COIN_OVERVIEW)
