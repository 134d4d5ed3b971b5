"""Price series operators shared by the market analytics.

A *series* is one coin in one currency. Its *quotes* are the Silver rows with a timestamp and a
positive finite price. *Points* are quotes deduplicated by timestamp, keeping the highest price.
The *close* of a UTC hour or day is its last point, and an hour's *return* is
ln(close / previous hour's close).

The data can be heavily skewed towards one series, so no window spans all of a series' points.
Operators either aggregate to closes first (at most 8,784 per year), or process short time *slices*
and then combine them using a few summary rows per slice.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from marketlake.functions.columns import is_positive_finite
from marketlake.functions.time import (
    DAY,
    HOUR,
    MINUTE,
    floor_time,
    to_micros,
    micros_between,
    utc_date,
)
from marketlake.operators.quote_time import with_quote_time

SERIES_KEYS = ["id", "vs_currency"]
MARKET_HOUR_KEYS = ["vs_currency", "hour_start"]
# Slice goes first: sorts compare the leading key fastest, and a skewed coin's rows share one id.
SLICE_KEYS = ["slice", *SERIES_KEYS]
SLICE_WIDTH = 15 * MINUTE


def series_window(*order_by: Column | str) -> WindowSpec:
    """Return a window partitioned by series. Use only on per-period aggregates to avoid skew."""
    return Window.partitionBy(*SERIES_KEYS).orderBy(*order_by)


def slice_window(*order_by: Column | str) -> WindowSpec:
    """Return a window partitioned by series and time slice."""
    return Window.partitionBy(*SLICE_KEYS).orderBy(*order_by)


def priced_quotes(silver: DataFrame) -> DataFrame:
    """Return valid Silver quotes with their `quote_time`, including duplicates."""
    has_series_keys = F.col("id").isNotNull() & F.col("vs_currency").isNotNull()
    return with_quote_time(
        silver.filter(has_series_keys & is_positive_finite("current_price"))
    )


def price_points(silver: DataFrame, slice_width: timedelta = SLICE_WIDTH) -> DataFrame:
    """Return the highest `price` per series and `quote_time`, with the start of its `slice`."""
    return (
        priced_quotes(silver)
        .groupBy(*SERIES_KEYS, "quote_time")
        .agg(F.max("current_price").alias("price"))
        .withColumn("slice", floor_time("quote_time", slice_width))
    )


def period_closes(
    silver: DataFrame, width: timedelta, start_col: str, *extra_aggs: Column
) -> DataFrame:
    """Return each period's `close_time` and `close_price`, with its start in `start_col`.

    `extra_aggs` are additional aggregates over the period's quotes.
    """
    last_point = F.max(F.struct("quote_time", "current_price"))
    return (
        priced_quotes(silver)
        .groupBy(floor_time("quote_time", width).alias(start_col), *SERIES_KEYS)
        .agg(
            last_point["quote_time"].alias("close_time"),
            last_point["current_price"].alias("close_price"),
            *extra_aggs,
        )
    )


def hourly_closes(silver: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return `period_closes` per UTC `hour_start`."""
    return period_closes(silver, HOUR, "hour_start", *extra_aggs)


def previous_hour_value(column_name: str) -> Column:
    """Return the column's value for the series' previous hour, or null if that hour is missing."""
    hourly_window = series_window("hour_start")
    is_consecutive = micros_between(
        F.lag("hour_start").over(hourly_window), "hour_start"
    ) == to_micros(HOUR)
    return F.when(is_consecutive, F.lag(column_name).over(hourly_window))


def with_log_return(closes: DataFrame) -> DataFrame:
    """Add `log_return` to hourly closes. It is null if the previous hour has no close."""
    return closes.withColumn(
        "log_return", F.ln(F.col("close_price") / previous_hour_value("close_price"))
    )


def hourly_returns(silver: DataFrame) -> DataFrame:
    """Return the hourly closes with a non-null `log_return`."""
    return with_log_return(hourly_closes(silver)).filter(
        F.col("log_return").isNotNull()
    )


def daily_closes(silver: DataFrame) -> DataFrame:
    """Return the `close_price` per UTC `quote_date`, with day-over-day `growth` and `change_pct`.

    Both are null if the previous calendar day has no close.
    """
    daily_window = series_window(F.unix_date("quote_date"))
    is_consecutive = (
        F.datediff("quote_date", F.lag("quote_date").over(daily_window)) == 1
    )
    growth = F.when(
        is_consecutive, F.col("close_price") / F.lag("close_price").over(daily_window)
    )
    return (
        period_closes(silver, DAY, "day_start")
        .select(*SERIES_KEYS, utc_date("day_start").alias("quote_date"), "close_price")
        .withColumn("growth", growth)
        .withColumn("change_pct", (F.col("growth") - 1) * 100)
    )
