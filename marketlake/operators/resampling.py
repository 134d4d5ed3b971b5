"""Price resampling: OHLC candles, a forward-filled grid, time-weighted means and rolling ranges.

See `operators.series` for terminology and for how time slices mitigate skew from busy coins.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.time import (
    DAY,
    HOUR,
    SECOND,
    floor_time,
    to_micros,
    micros_between,
    period_number,
    shift_timestamp,
    utc_date,
    fit_bucket_width,
)
from marketlake.operators.series import (
    SERIES_KEYS,
    SLICE_KEYS,
    SLICE_WIDTH,
    series_window,
    slice_window,
    hourly_closes,
    price_points,
)
from marketlake.sources.scratch import materialize


def candles(
    silver: DataFrame, width: timedelta = HOUR, start_col: str = "hour_start"
) -> DataFrame:
    """Aggregate price points into OHLC candles, with each period's start in `start_col`."""
    return (
        price_points(silver, width)
        .groupBy(*SERIES_KEYS, F.col("slice").alias(start_col))
        .agg(
            F.min_by("price", "quote_time").alias("open_price"),
            F.max("price").alias("high_price"),
            F.min("price").alias("low_price"),
            F.max_by("price", "quote_time").alias("close_price"),
            F.count("*").alias("point_count"),
        )
    )


def hourly_grid(silver: DataFrame) -> DataFrame:
    """Return hourly prices from each series' first close to its last, forward-filling gaps."""
    hour = period_number("hour_start", HOUR)
    gap_hours = F.lead(hour).over(series_window("hour_start")) - hour - 1
    return (
        hourly_closes(silver)
        .withColumn("empty_hours", F.coalesce(gap_hours.cast("int"), F.lit(0)))
        .withColumn("hours_carried", F.explode(F.sequence(F.lit(0), "empty_hours")))
        .select(
            *SERIES_KEYS,
            F.timestamp_micros((hour + F.col("hours_carried")) * to_micros(HOUR)).alias(
                "hour_start"
            ),
            F.col("close_price").alias("price"),
            "hours_carried",
        )
    )


def time_weighted_prices(
    silver: DataFrame, max_hold: timedelta = HOUR, slice_width: timedelta = SLICE_WIDTH
) -> DataFrame:
    """Compute the time-weighted average price (TWAP) per series and UTC day.

    A price is valid until the next point, for at most `max_hold`, and never past midnight. Only
    the last point in a slice needs the next slice to determine its duration.
    """
    next_quote_time = F.coalesce(
        F.lead("quote_time").over(slice_window("quote_time")), "quote_time"
    )
    max_hold_micros = F.lit(to_micros(max_hold))
    slices = (
        price_points(silver, fit_bucket_width(DAY, slice_width))
        .withColumn(
            "held",
            F.least(micros_between("quote_time", next_quote_time), max_hold_micros),
        )
        .groupBy(*SLICE_KEYS)
        .agg(
            F.sum("held").alias("held"),
            F.sum(F.col("price") * F.col("held")).alias("area"),
            F.min("quote_time").alias("first_time"),
            F.max("quote_time").alias("last_time"),
            F.max_by("price", "quote_time").alias("last_price"),
        )
        .withColumn("quote_date", utc_date("slice"))
    )
    day_window = Window.partitionBy(*SERIES_KEYS, "quote_date").orderBy("slice")
    ends_at = F.coalesce(
        F.lead("first_time").over(day_window),
        shift_timestamp(floor_time("slice", DAY), DAY),
    )
    total_micros = F.sum(F.col("held") + F.col("last_held"))
    weighted_sum = F.sum(F.col("area") + F.col("last_price") * F.col("last_held"))
    return (
        slices.withColumn(
            "last_held", F.least(micros_between("last_time", ends_at), max_hold_micros)
        )
        .groupBy(*SERIES_KEYS, "quote_date")
        .agg(
            (weighted_sum / total_micros).alias("weighted_price"),
            (total_micros / to_micros(SECOND)).alias("covered_seconds"),
        )
    )


def rolling_range(
    silver: DataFrame, span: timedelta = DAY, slice_width: timedelta = SLICE_WIDTH
) -> DataFrame:
    """Compute the rolling high, low and point count over the trailing `span` at each point.

    A sliding frame would rescan the span for every point. Instead, the span is split into a
    prefix of the current slice, the full slices before it, and a suffix of the slice where the
    span begins. Each point also emits an expiry event for when it leaves the span, which puts the
    suffix in the same slice as the prefix. A forward and a backward running aggregate then
    produce each result in constant time.
    """
    slice_width = fit_bucket_width(span, slice_width)
    series_points = materialize(price_points(silver, slice_width))

    def build_event(kind: str, delay: timedelta) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"),
            shift_timestamp("slice", delay).alias("slice"),
            shift_timestamp("quote_time", delay).alias("quote_time"),
        )

    events = series_points.select(
        *SERIES_KEYS,
        "price",
        F.inline(
            F.array(build_event("enters", timedelta(0)), build_event("expires", span))
        ),
    )
    full_slices_window = series_window(
        period_number("slice", slice_width)
    ).rangeBetween(1 - span // slice_width, -1)
    full_slice_stats = (
        series_points.groupBy(*SLICE_KEYS)
        .agg(
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.count("*").alias("size"),
        )
        .select(
            *SLICE_KEYS,
            F.max("high").over(full_slices_window).alias("high"),
            F.min("low").over(full_slices_window).alias("low"),
            F.sum("size").over(full_slices_window).alias("size"),
        )
    )
    # The full-slice summary row has a null timestamp and sorts first. A point that expires exactly
    # at another's timestamp is outside that point's span, so it must sort after it going backward.
    forward_window = slice_window("quote_time").rowsBetween(
        Window.unboundedPreceding, 0
    )
    backward_window = slice_window(F.desc("quote_time"), "kind").rowsBetween(
        Window.unboundedPreceding, 0
    )
    prefix_price = F.when(F.col("kind") == "enters", F.col("price"))
    suffix_price = F.when(F.col("kind") == "expires", F.col("price"))
    high = F.greatest(
        F.max(F.coalesce(prefix_price, "high")).over(forward_window),
        F.max(suffix_price).over(backward_window),
    )
    low = F.least(
        F.min(F.coalesce(prefix_price, "low")).over(forward_window),
        F.min(suffix_price).over(backward_window),
    )
    weight = F.coalesce("size", prefix_price.isNotNull().cast("long"))
    point_count = F.sum(weight).over(forward_window) + F.count(suffix_price).over(
        backward_window
    )
    return (
        events.unionByName(full_slice_stats, allowMissingColumns=True)
        .withColumns(
            {"rolling_high": high, "rolling_low": low, "point_count": point_count}
        )
        .filter(F.col("kind") == "enters")
        .select(
            *SERIES_KEYS,
            "quote_time",
            "price",
            "rolling_high",
            "rolling_low",
            "point_count",
        )
    )
