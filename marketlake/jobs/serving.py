"""SQL serving layer for Silver and Gold: catalog registration and standard reports.

The four tables are named `silver`, `latest_snapshot`, `hourly_aggregates` and
`daily_aggregates`, whether they are external tables or views.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from marketlake.jobs.gold import affected_daily_partitions, affected_hourly_partitions
from marketlake.operators.aggregates import daily_aggregates, hourly_aggregates
from marketlake.operators.snapshots import latest_snapshot
from marketlake.session import run_concurrently
from marketlake.sources import catalog
from marketlake.sources.files import Partition
from marketlake.sources.gold import SNAPSHOT, daily_table, hourly_table, snapshot_table
from marketlake.sources.layout import Lake
from marketlake.sources.silver import get_retention_cutoff, is_expired, silver_table

DEFAULT_DATABASE = "marketlake"
_TABLES = ("silver", SNAPSHOT, "hourly_aggregates", "daily_aggregates")

ROWS_PER_PARTITION = """
    SELECT 'silver' AS table_name, ingest_date, ingest_hour, count(*) AS row_count
    FROM silver GROUP BY ingest_date, ingest_hour
    UNION ALL
    SELECT 'hourly_aggregates', ingest_date, CAST(ingest_hour AS STRING), count(*)
    FROM hourly_aggregates GROUP BY ingest_date, ingest_hour
    UNION ALL
    SELECT 'daily_aggregates', ingest_date, NULL, count(*)
    FROM daily_aggregates GROUP BY ingest_date
    UNION ALL
    SELECT 'latest_snapshot', NULL, NULL, count(*) FROM latest_snapshot
"""

ROWS_PER_DATE = """
    SELECT ingest_date,
           count_if(layer = 'silver') AS silver_rows,
           count_if(layer = 'hourly') AS hourly_rows,
           count_if(layer = 'daily') AS daily_rows,
           count_if(layer = 'snapshot') AS snapshot_rows
    FROM (
        SELECT ingest_date, 'silver' AS layer FROM silver
        UNION ALL SELECT ingest_date, 'hourly' FROM hourly_aggregates
        UNION ALL SELECT ingest_date, 'daily' FROM daily_aggregates
        UNION ALL SELECT ingest_date, 'snapshot' FROM latest_snapshot
    )
    GROUP BY ingest_date
"""

DAILY_REPORT = """
    SELECT daily.id, daily.symbol, daily.ingest_date,
           avg_price, max_price, min_price, avg_total_volume, avg_market_cap, record_count,
           hours_quoted, latest.current_price AS latest_price
    FROM daily_aggregates AS daily
    JOIN (
        SELECT id, symbol, ingest_date, count(*) AS hours_quoted
        FROM hourly_aggregates GROUP BY id, symbol, ingest_date
    ) USING (id, symbol, ingest_date)
    LEFT JOIN latest_snapshot AS latest ON latest.id = daily.id
"""

# Gold has no partition for an empty date, so those few rows are read from Silver.
COIN_OVERVIEW = """
    SELECT id, symbol, current_price AS latest_price, silver_rows,
           coalesce(days, 0) + undated_days AS days_quoted,
           coalesce(hours, 0) + undated_hours AS hours_quoted,
           greatest(high, undated_high) AS highest_price,
           least(low, undated_low) AS lowest_price
    FROM latest_snapshot
    JOIN (
        SELECT id, count(*) AS silver_rows,
               least(count_if(undated), 1) AS undated_days,
               size(collect_set(try_cast(ingest_hour AS INT)) FILTER (WHERE undated))
                   AS undated_hours,
               max(current_price) FILTER (WHERE undated) AS undated_high,
               min(current_price) FILTER (WHERE undated) AS undated_low
        FROM (SELECT *, ingest_date = '' AND symbol IS NOT NULL AS undated FROM silver)
        GROUP BY id
    ) USING (id)
    LEFT JOIN (
        SELECT id, count(DISTINCT ingest_date, ingest_hour) AS hours
        FROM hourly_aggregates GROUP BY id
    ) USING (id)
    LEFT JOIN (
        SELECT id, count(DISTINCT ingest_date) AS days,
               max(max_price) AS high, min(min_price) AS low
        FROM daily_aggregates GROUP BY id
    ) USING (id)
"""

HOUR_AND_DAY = """
    SELECT ingest_date, id, symbol,
           coalesce(hour_count, 0) AS hour_count, hour_avg_price,
           record_count AS day_count, avg_price AS day_avg_price, latest_price
    FROM daily_aggregates
    LEFT JOIN (
        SELECT id, symbol, record_count AS hour_count, avg_price AS hour_avg_price
        FROM hourly_aggregates WHERE ingest_date = :date AND ingest_hour = :hour
    ) USING (id, symbol)
    LEFT JOIN (SELECT id, current_price AS latest_price FROM latest_snapshot) USING (id)
    WHERE ingest_date = :date
"""

DISTANCE_FROM_HIGH = """
    SELECT id, latest.symbol, latest.current_price AS latest_price,
           max(daily.max_price) AS highest_price,
           try_divide(latest.current_price, max(daily.max_price)) AS share_of_high,
           sum(daily.record_count) AS record_count
    FROM latest_snapshot AS latest
    JOIN daily_aggregates AS daily USING (id)
    GROUP BY id, latest.symbol, latest.current_price
"""


def register_lake(
    spark: SparkSession, lake: Lake, database: str = DEFAULT_DATABASE
) -> None:
    """Register the four stored tables in `database`, or refresh their metadata after writes."""
    register = partial(catalog.register_table, spark, database)
    catalog.create_database(spark, database, lake.path("warehouse"))
    run_concurrently(
        spark,
        lambda: register_silver(spark, lake, database),
        lambda: catalog.register_version(
            spark, database, SNAPSHOT, snapshot_table(lake.gold)
        ),
        lambda: register("hourly_aggregates", hourly_table(lake.gold)),
        lambda: register("daily_aggregates", daily_table(lake.gold)),
    )


def register_silver(
    spark: SparkSession, lake: Lake, database: str = DEFAULT_DATABASE
) -> None:
    """Register only Silver, with all its unexpired partitions and their merged schema."""
    catalog.create_database(spark, database, lake.path("warehouse"))
    table = silver_table(lake.silver)
    catalog.register_table(
        spark, database, "silver", table, hidden=_build_expiry_predicate(spark, lake)
    )


def serving_databases(spark: SparkSession, lake: Lake) -> list[str]:
    """Return the databases in the session catalog where the lake is registered."""
    return catalog.find_databases_with_table(spark, "silver", silver_table(lake.silver))


def refresh_catalog(
    spark: SparkSession, lake: Lake, changed: Sequence[Partition]
) -> None:
    """Refresh the `changed` Silver and downstream Gold partitions in every serving database.

    The cost is independent of history size. The snapshot needs no refresh, because every write
    points it to the new version.
    """
    is_hidden = _build_expiry_predicate(spark, lake)
    visible_partitions = [
        values for values in changed if not (is_hidden and is_hidden(values))
    ]
    gold_updates = [
        (
            "hourly_aggregates",
            hourly_table(lake.gold),
            affected_hourly_partitions(visible_partitions),
        ),
        (
            "daily_aggregates",
            daily_table(lake.gold),
            affected_daily_partitions(visible_partitions),
        ),
    ]
    for database in serving_databases(spark, lake):
        refresh = partial(catalog.refresh_partitions, spark, database)
        run_concurrently(
            spark,
            partial(refresh, "silver", silver_table(lake.silver), visible_partitions),
            *(partial(refresh, *update, fixed_schema=True) for update in gold_updates),
        )


def query_quotes(
    silver: DataFrame, statement: str, parameters: dict | None = None
) -> DataFrame:
    """Run a SQL query over Silver rows and the Gold views derived from them, without writing.

    Spark computes only the parts of Gold that the query uses.
    """
    views = (
        silver,
        latest_snapshot(silver),
        hourly_aggregates(silver),
        daily_aggregates(silver),
    )
    return catalog.sql_over(dict(zip(_TABLES, views)), statement, parameters)


def _build_expiry_predicate(
    spark: SparkSession, lake: Lake
) -> Callable[[Partition], bool] | None:
    cutoff = get_retention_cutoff(spark, lake.silver)
    return (lambda partition: is_expired(partition[0], cutoff)) if cutoff else None
