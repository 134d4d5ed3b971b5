"""Price range alerts over one-hour sliding windows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlake.functions.time import (
    HOUR,
    MINUTE,
    floor_time,
    period_number,
    shift_timestamp,
    utc_date,
)
from marketlake.operators.series import SERIES_KEYS, priced_quotes
from marketlake.schemas import DATE, DOUBLE, TIMESTAMP, INT, LONG, STRING, struct_of
from marketlake.sources.table import Table
from marketlake.streaming.runner import StreamConfig, merge_partial_aggregates

SLIDE = 15 * MINUTE

_ALERT_SCHEMA = struct_of(
    id=STRING,
    vs_currency=STRING,
    window_start=TIMESTAMP,
    low_price=DOUBLE,
    high_price=DOUBLE,
    quote_count=LONG,
    window_date=DATE,
    window_hour=INT,
)


def alert_table(root: str) -> Table:
    """Return the table of alerts per series and window, partitioned by window start hour."""
    return Table(root, _ALERT_SCHEMA, ("window_date", "window_hour"))


def start_alert_stream(
    quotes: DataFrame, table_root: str, run: StreamConfig, max_ratio: float = 1.05
) -> StreamingQuery:
    """Start a stream that records windows whose high/low price ratio exceeds `max_ratio`.

    Windows are one hour long and slide every 15 minutes. An alert is written in the micro-batch
    that triggers it and is updated by late data, with no limit on lateness.
    """
    prices = priced_quotes(quotes).select(*SERIES_KEYS, "quote_time", "current_price")
    state_path = run.state_path("ranges_by_hour")
    return run.start(
        prices.writeStream.foreachBatch(
            lambda batch_df, batch_id: update_alerts(
                batch_df, batch_id, table_root, state_path, max_ratio
            )
        )
    )


def update_alerts(
    prices: DataFrame, batch_id: int, table_root: str, state_path: str, max_ratio: float
) -> None:
    """Upsert alerts for the hours affected by a micro-batch. Idempotent on retry.

    Rows are pre-aggregated into 15-minute buckets, so only those are exploded into four windows.
    """
    state_table, manifest = merge_partial_aggregates(
        _quarter_ranges(prices),
        batch_id,
        state_path,
        lambda partials: _merge_ranges(partials, "quarter", "hour"),
        F.col("hour").cast("string"),
    )
    windowed_ranges = (
        state_table.read(prices.sparkSession, manifest.changed)
        .withColumn("window_start", F.explode(F.array(*_window_starts())))
        .filter(period_number("window_start", HOUR) == F.col("hour"))
    )
    alerts = (
        _merge_ranges(windowed_ranges, "window_start", "hour")
        .filter(F.col("high_price") / F.col("low_price") > max_ratio)
        .withColumn("window_date", utc_date("window_start"))
        .withColumn("window_hour", F.pmod("hour", F.lit(24)).cast("int"))
    )
    alert_table(table_root).replace_partitions(alerts.drop("hour"))


def _quarter_ranges(prices: DataFrame) -> DataFrame:
    """Compute 15-minute price ranges per series, repeated for each `hour` their windows start in."""
    quote_ranges = prices.select(
        *SERIES_KEYS,
        floor_time("quote_time", SLIDE).alias("quarter"),
        *(F.col("current_price").alias(name) for name in ("low_price", "high_price")),
        F.lit(1).alias("quote_count"),
    )
    hours = F.array_distinct(
        F.array(*(period_number(start, HOUR) for start in _window_starts()))
    )
    return _merge_ranges(quote_ranges, "quarter").withColumn("hour", F.explode(hours))


def _merge_ranges(ranges: DataFrame, *keys: str) -> DataFrame:
    return ranges.groupBy(*SERIES_KEYS, *keys).agg(
        F.min("low_price").alias("low_price"),
        F.max("high_price").alias("high_price"),
        F.sum("quote_count").alias("quote_count"),
    )


def _window_starts() -> list[Column]:
    return [
        shift_timestamp("quarter", -offset * SLIDE) for offset in range(HOUR // SLIDE)
    ]
