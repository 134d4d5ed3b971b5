"""Price feed quality checks: gaps, frozen prices, bad ticks and incorrect reported changes.

See `operators.series` for terminology, and for how time slices mitigate skew from heavily quoted coins.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from marketlake.functions.columns import is_finite, median_of_sorted
from marketlake.functions.time import (
    HOUR,
    MINUTE,
    POLL_INTERVAL,
    floor_time,
    to_micros,
    micros_between,
    period_number,
    shift_timestamp,
)
from marketlake.operators.series import (
    SERIES_KEYS,
    SLICE_KEYS,
    SLICE_WIDTH,
    series_window,
    slice_window,
    period_closes,
    price_points,
    priced_quotes,
)
from marketlake.schemas import REPORTED_CHANGE_COLUMNS


def find_quote_gaps(
    silver: DataFrame, gap_threshold: timedelta = 15 * MINUTE
) -> DataFrame:
    """Find gaps between consecutive price points that exceed `gap_threshold`.

    No such gap fits inside a period of that length, so each period's first and last timestamps suffice.
    """
    periods = (
        priced_quotes(silver)
        .groupBy(*SERIES_KEYS, floor_time("quote_time", gap_threshold))
        .agg(
            F.min("quote_time").alias("gap_end"), F.max("quote_time").alias("last_time")
        )
    )
    gap_micros = micros_between("gap_start", "gap_end")
    missed_polls = F.floor(gap_micros / to_micros(POLL_INTERVAL)) - 1
    return (
        periods.withColumn(
            "gap_start", F.lag("last_time").over(series_window("gap_end"))
        )
        .filter(gap_micros > to_micros(gap_threshold))
        .select(
            *SERIES_KEYS, "gap_start", "gap_end", missed_polls.alias("missed_polls")
        )
    )


def frozen_price_runs(
    silver: DataFrame,
    min_duration: timedelta = HOUR,
    min_points: int = 3,
    slice_width: timedelta = SLICE_WIDTH,
) -> DataFrame:
    """Find runs of consecutive points with an identical price lasting at least `min_duration`.

    A run with other prices on both sides within its slice is too short to report, so only the
    first and last run of each slice are merged across slice boundaries.
    """
    slice_time_window = slice_window("quote_time")
    boundary_runs = (
        price_points(silver, min(slice_width, min_duration))
        .withColumn("moved", F.col("price") != F.lag("price").over(slice_time_window))
        .withColumns(
            {
                "piece": F.count_if("moved").over(slice_time_window),
                "last_piece": F.count_if("moved").over(
                    _unbounded_window(slice_time_window)
                ),
            }
        )
        .filter((F.col("piece") == 0) | (F.col("piece") == F.col("last_piece")))
        .groupBy(*SLICE_KEYS, "piece", "price")
        .agg(
            F.min("quote_time").alias("run_start"),
            F.max("quote_time").alias("run_end"),
            F.count("*").alias("point_count"),
        )
    )
    series_time_window = series_window("run_start")
    starts_run = (F.col("piece") > 0) | (
        F.col("price") != F.lag("price").over(series_time_window)
    )
    return (
        boundary_runs.withColumn("starts_run", starts_run)
        .withColumn("run", F.count_if("starts_run").over(series_time_window))
        .groupBy(*SERIES_KEYS, "run", "price")
        .agg(
            F.min("run_start").alias("run_start"),
            F.max("run_end").alias("run_end"),
            F.sum("point_count").alias("point_count"),
        )
        .filter(F.col("point_count") >= min_points)
        .filter(micros_between("run_start", "run_end") >= to_micros(min_duration))
        .select(*SERIES_KEYS, "run_start", "run_end", "price", "point_count")
    )


def price_spikes(
    silver: DataFrame,
    reach: int = 5,
    min_points: int = 5,
    normal_ratios: tuple[float, float] = (0.6, 1.5),
    slice_width: timedelta = SLICE_WIDTH,
) -> DataFrame:
    """Find price outliers against a centered rolling median with `reach` points on either side.

    Interior points are evaluated within their slice. Points within `reach` of a slice boundary are
    evaluated in a second pass over the outer `2 * reach` points at each end of every slice in the
    series, which include all their neighbours.
    """

    def collect_rolling_prices(window: WindowSpec) -> Column:
        return F.collect_list("price").over(window.rowsBetween(-reach, reach))

    median = median_of_sorted(F.sort_array("around"))
    ratio = F.col("price") / median
    # Most prices are close to both the window's min and max, so this prefilter skips the median sort.
    min_ratio, max_ratio = normal_ratios
    is_candidate = (F.col("price") / F.array_max("around") < min_ratio) | (
        F.col("price") / F.array_min("around") > max_ratio
    )
    is_spike = (
        is_candidate
        & (F.size("around") >= min_points)
        & ~ratio.between(min_ratio, max_ratio)
    )

    slice_time_window = slice_window("quote_time")
    position = F.row_number().over(slice_time_window)
    boundary_distance = F.least(
        position, F.count("*").over(_unbounded_window(slice_time_window)) + 1 - position
    )
    is_near_boundary = F.col("depth") <= 2 * reach
    candidates = (
        price_points(silver, slice_width)
        .withColumns(
            {
                "depth": boundary_distance,
                "around": collect_rolling_prices(slice_time_window),
            }
        )
        .filter(is_near_boundary | is_spike)
    )
    boundary_window = Window.partitionBy(
        *SERIES_KEYS, F.when(~is_near_boundary, F.col("slice"))
    ).orderBy("quote_time")
    rolling_prices = F.when(
        F.col("depth") <= reach, collect_rolling_prices(boundary_window)
    ).otherwise(F.col("around"))
    return (
        candidates.withColumn("around", rolling_prices)
        .filter(is_spike)
        .select(
            *SERIES_KEYS,
            "quote_time",
            "price",
            median.alias("median_price"),
            ratio.alias("ratio"),
        )
    )


def check_stated_changes(
    silver: DataFrame,
    max_gap: float = 2.0,
    tolerance: timedelta = 15 * MINUTE,
    slice_width: timedelta = SLICE_WIDTH,
) -> DataFrame:
    """Compare the provider's reported percentage changes with changes computed from Silver prices.

    A quote's base price is the last price at or up to `tolerance` before the horizon's start. Per
    series and horizon, count the quotes compared and those off by over `max_gap` percentage points.
    """
    deviation = F.abs(
        (F.col("current_price") / F.col("base_price") - 1) * 100 - F.col("stated")
    )
    return (
        _with_base_price(silver, tolerance, slice_width)
        .groupBy(*SERIES_KEYS, "horizon_hours")
        .agg(
            F.sum("copies").alias("compared_rows"),
            F.sum(F.when(deviation > max_gap, F.col("copies")).otherwise(0)).alias(
                "mismatched_rows"
            ),
            F.max(deviation).alias("max_gap"),
        )
    )


def _with_base_price(
    silver: DataFrame, tolerance: timedelta, slice_width: timedelta
) -> DataFrame:
    """Add base prices with an as-of join, using one sort per slice to avoid generating row pairs.

    Each quote produces a price row at its own timestamp (horizon 0) and a lookup row at the start
    of each horizon. A slice's close is carried forward to later slices within `tolerance`.
    Lookups before the first slice cannot match and are filtered out before the shuffle.
    """
    reported_changes = {0: F.lit(0.0)} | {
        hours: F.col(name) for hours, name in REPORTED_CHANGE_COLUMNS.items()
    }
    horizon_structs = (
        F.struct(
            F.lit(hours).alias("horizon_hours"),
            shift_timestamp("quote_time", -hours * HOUR).alias("at"),
            change.alias("stated"),
        )
        for hours, change in reported_changes.items()
    )
    slice_closes = period_closes(silver, slice_width, "slice_start")
    # Use `close_time` to reuse the scan for the closes; `slice_start` would trigger a separate scan.
    first_slice_start = slice_closes.agg(
        floor_time(F.min("close_time"), slice_width)
    ).scalar()
    prices_and_lookups = (
        priced_quotes(silver)
        .groupBy(
            *SERIES_KEYS,
            "quote_time",
            "current_price",
            *REPORTED_CHANGE_COLUMNS.values(),
        )
        .agg(F.count("*").alias("copies"))
        .select(
            *SERIES_KEYS, "current_price", "copies", F.inline(F.array(*horizon_structs))
        )
        .filter(is_finite("stated") & (F.col("at") >= first_slice_start))
        .withColumn("slice", period_number("at", slice_width))
    )
    close_slice = period_number("close_time", slice_width)
    num_carry_slices = -(-tolerance // slice_width)
    carried_closes = slice_closes.select(
        *SERIES_KEYS,
        F.col("close_price").alias("current_price"),
        F.lit(0).alias("horizon_hours"),
        F.col("close_time").alias("at"),
        F.explode(F.sequence(close_slice + 1, close_slice + num_carry_slices)).alias(
            "slice"
        ),
    )
    is_price = F.col("horizon_hours") == 0
    as_of_window = slice_window("at", "horizon_hours", "current_price").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        prices_and_lookups.unionByName(carried_closes, allowMissingColumns=True)
        # Repartition first, or the window's shuffle would also carry its derived time and price inputs.
        .repartition(*SLICE_KEYS)
        .withColumns(
            {
                "base_time": F.max(F.when(is_price, F.col("at"))).over(as_of_window),
                "base_price": F.last(
                    F.when(is_price, F.col("current_price")), True
                ).over(as_of_window),
            }
        )
        .filter(~is_price & (micros_between("base_time", "at") <= to_micros(tolerance)))
    )


def _unbounded_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
