"""Timestamp resolution for Silver rows.

Uses `ingest_ts_utc` if it can be parsed, and falls back to the start of the row's partition hour.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.columns import evaluate_once
from marketlake.functions.time import hour_partition, parse_timestamp, partition_start
from marketlake.schemas import HOUR_PARTITION


# Cache both expressions: building them takes a hundred or so JVM calls, and most plans use them.
@cache
def stated_time() -> Column:
    """Parse `ingest_ts_utc` as a timestamp, returning null if it is invalid."""
    return parse_timestamp(F.col("ingest_ts_utc"))


@cache
def filed_time() -> Column:
    """Return the start of the row's partition hour, or null if the partition is invalid."""
    return partition_start(*(F.col(name).cast("string") for name in HOUR_PARTITION))


def with_quote_time(quotes: DataFrame) -> DataFrame:
    """Add `quote_time` and drop rows whose timestamp cannot be resolved.

    The fallback requires both partition columns; otherwise only `ingest_ts_utc` is used.
    """
    timestamp = stated_time()
    if set(HOUR_PARTITION) <= set(quotes.columns):
        timestamp = F.coalesce(timestamp, filed_time())
    return quotes.withColumn("quote_time", evaluate_once(timestamp)).filter(
        F.col("quote_time").isNotNull()
    )


def reassign_quote_partitions(quotes: DataFrame) -> DataFrame:
    """Recompute each row's partition values from its timestamp.

    The original values are saved as `old_date` and `old_hour`. `refile_action` is `kept` if both
    strings are unchanged, `moved` if either differs, and `quarantined` for a row without a
    timestamp, whose new values are null.
    """
    backup_columns = {"old_date": "ingest_date", "old_hour": "ingest_hour"}
    is_unchanged = F.array(*backup_columns).eqNullSafe(
        F.array(*backup_columns.values())
    )
    action = (
        F.when(F.isnull("quote_time"), "quarantined")
        .when(is_unchanged, "kept")
        .otherwise("moved")
    )
    return (
        quotes.withColumn(
            "quote_time", evaluate_once(F.coalesce(stated_time(), filed_time()))
        )
        .withColumns(
            {
                name: F.nullif(source, F.lit(""))
                for name, source in backup_columns.items()
            }
        )
        .withColumns(hour_partition("quote_time"))
        .withColumn("refile_action", action)
        .drop("quote_time")
    )
