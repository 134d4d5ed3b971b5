"""Realized volatility and maximum drawdown. See `operators.series` for terminology."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.time import utc_date
from marketlake.operators.series import (
    SERIES_KEYS,
    SLICE_KEYS,
    SLICE_WIDTH,
    series_window,
    slice_window,
    hourly_returns,
    price_points,
)


def realized_volatility(silver: DataFrame) -> DataFrame:
    """Compute the root sum of squares, minimum and maximum of hourly returns per UTC day."""
    log_return = F.col("log_return")
    return (
        hourly_returns(silver)
        .groupBy(*SERIES_KEYS, utc_date("hour_start").alias("quote_date"))
        .agg(
            F.count("*").cast("int").alias("return_count"),
            F.sqrt(F.sum(log_return * log_return)).alias("volatility"),
            F.min(log_return).alias("worst_return"),
            F.max(log_return).alias("best_return"),
        )
    )


def max_drawdown(silver: DataFrame, slice_width: timedelta = SLICE_WIDTH) -> DataFrame:
    """Compute each series' maximum drawdown, breaking ties by earliest trough and peak.

    The largest drawdown ending in a slice either starts in that slice, or runs from the highest
    point of all earlier slices to this slice's lowest point.
    """
    # Both structs sort the most extreme price first, so `min` selects it and breaks ties by time.
    peak_struct = F.struct((-F.col("price")).alias("negated"), "quote_time", "price")
    trough_struct = F.struct("price", "quote_time")
    slices = (
        price_points(silver, slice_width)
        .withColumn("peak", F.min(peak_struct).over(slice_window("quote_time")))
        .groupBy(*SLICE_KEYS)
        .agg(
            F.min("peak").alias("highest"),
            F.min(trough_struct).alias("lowest"),
            F.min(_drawdown_struct(F.col("peak"), trough_struct)).alias("inner_fall"),
        )
    )
    prior_slices_window = series_window("slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    cross_slice_drawdown = F.when(
        F.col("peak").isNotNull(), _drawdown_struct(F.col("peak"), F.col("lowest"))
    )
    return (
        slices.withColumn("peak", F.min("highest").over(prior_slices_window))
        .groupBy(*SERIES_KEYS)
        .agg(F.min(F.least("inner_fall", cross_slice_drawdown)).alias("fall"))
        .select(
            *SERIES_KEYS,
            F.abs("fall.change").alias("drawdown"),
            "fall.peak_time",
            "fall.peak_price",
            "fall.trough_time",
            "fall.trough_price",
        )
    )


def _drawdown_struct(peak: Column, trough: Column) -> Column:
    """Build a struct that sorts by largest drawdown, then by earliest trough and peak."""
    return F.struct(
        (trough["price"] / peak["price"] - 1).alias("change"),
        trough["quote_time"].alias("trough_time"),
        peak["quote_time"].alias("peak_time"),
        peak["price"].alias("peak_price"),
        trough["price"].alias("trough_price"),
    )
