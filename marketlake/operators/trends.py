"""Price and volume trend indicators. See `operators.series` for terminology."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.columns import is_positive_finite
from marketlake.functions.time import valid_date
from marketlake.operators.ranking import top_per_group
from marketlake.operators.series import (
    SERIES_KEYS,
    series_window,
    daily_closes,
    hourly_closes,
)

_NEGLIGIBLE_WEIGHT = 1e-100


def daily_trend(silver: DataFrame) -> DataFrame:
    """Return daily closes with percent change, 7-day moving average and consecutive up days."""
    daily_window = series_window(F.unix_date("quote_date"))
    window_7d = daily_window.rangeBetween(-6, 0)
    is_up_day = F.coalesce(F.col("growth") > 1, F.lit(False))
    streak_reset_date = F.max(F.when(~is_up_day, F.col("quote_date"))).over(
        daily_window
    )
    return daily_closes(silver).select(
        *SERIES_KEYS,
        "quote_date",
        "close_price",
        "change_pct",
        F.avg("close_price").over(window_7d).alias("mean_7d"),
        F.count("*").over(window_7d).cast("int").alias("days_in_window"),
        F.datediff("quote_date", streak_reset_date).alias("rising_days"),
    )


def top_movers(silver: DataFrame, count: int = 10) -> DataFrame:
    """Return the top `count` gainers and losers per day and currency, breaking ties by lowest id."""
    group_keys = ["vs_currency", "quote_date", "direction"]
    price_changes = (
        daily_closes(silver)
        .filter(F.col("change_pct") != 0)
        .withColumn(
            "direction", F.when(F.col("change_pct") > 0, "gainer").otherwise("loser")
        )
    )
    ranked = top_per_group(
        price_changes, group_keys, [F.abs("change_pct").desc(), "id"], count, "place"
    )
    return ranked.select(*group_keys, "place", "id", "close_price", "change_pct")


def volume_surges(
    silver: DataFrame, min_ratio: float = 2.5, lookback_days: int = 7, min_days: int = 3
) -> DataFrame:
    """Return days where volume exceeds `min_ratio` times its mean over the prior `lookback_days`.

    Daily volume is averaged rather than summed because each quote already covers 24 hours.
    """
    daily_volumes = (
        silver.filter(
            F.col("vs_currency").isNotNull() & is_positive_finite("total_volume")
        )
        .groupBy(*SERIES_KEYS, "ingest_date")
        .agg(F.avg("total_volume").alias("day_volume"))
        .withColumn("day", F.unix_date(valid_date(F.col("ingest_date"))))
        .filter(F.col("day").isNotNull())
    )
    lookback_window = series_window("day").rangeBetween(-lookback_days, -1)
    return (
        daily_volumes.withColumns(
            {
                "baseline_volume": F.avg("day_volume").over(lookback_window),
                "baseline_days": F.count("*").over(lookback_window).cast("int"),
            }
        )
        .withColumn("ratio", F.col("day_volume") / F.col("baseline_volume"))
        .filter((F.col("baseline_days") >= min_days) & (F.col("ratio") > min_ratio))
        .drop("day")
    )


def exponential_trend(
    silver: DataFrame,
    fast_span: int = 12,
    slow_span: int = 26,
    tolerance: float = 0.001,
) -> DataFrame:
    """Classify the trend from fast and slow exponential moving averages (EMAs) of hourly closes.

    The trend is `flat` when the fast-to-slow ratio is within `tolerance` of 1.
    """
    closes = hourly_closes(silver).select(*SERIES_KEYS, "hour_start", "close_price")
    closes = with_exponential_average(closes, "fast_average", fast_span)
    closes = with_exponential_average(closes, "slow_average", slow_span)
    ratio = F.col("fast_average") / F.col("slow_average")
    trend = (
        F.when(ratio > 1 + tolerance, "up")
        .when(ratio < 1 - tolerance, "down")
        .otherwise("flat")
    )
    return closes.withColumn("trend", trend).drop("close_price")


def with_exponential_average(
    closes: DataFrame, output_column: str, span: int
) -> DataFrame:
    """Add an EMA column, seeded with the first close, with smoothing factor 2 / (span + 1).

    With decay d, the recurrence unrolls to d^n times a running sum of close / d^k, which a window
    computes in one pass. To keep d^k from underflowing a double, the sum restarts in blocks, each
    carrying over the previous block's final value. Older blocks are ignored, as their weight is
    below 1e-100.
    """
    if span < 2:
        raise ValueError("span must be at least 2")
    alpha = 2 / (span + 1)
    decay = 1 - alpha
    block_length = math.ceil(math.log(_NEGLIGIBLE_WEIGHT, decay))

    hourly_window = series_window("hour_start")
    block_window = Window.partitionBy(*SERIES_KEYS, "_block").orderBy("hour_start")
    offset = F.col("_step") % block_length
    cumulative_decay = F.pow(F.lit(decay), offset)
    term = (
        F.when(F.col("_step") == 0, 1.0).otherwise(alpha)
        * F.col("close_price")
        / cumulative_decay
    )
    previous_block_ema = F.last(
        F.when(offset == block_length - 1, F.col(output_column)), True
    ).over(hourly_window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        closes.withColumn("_step", F.row_number().over(hourly_window) - 1)
        .withColumn("_block", F.floor(F.col("_step") / block_length))
        .withColumn(output_column, cumulative_decay * F.sum(term).over(block_window))
        .withColumn(
            output_column,
            F.col(output_column)
            + decay * cumulative_decay * F.coalesce(previous_block_ema, F.lit(0.0)),
        )
        .drop("_step", "_block")
    )
