"""Approximate quantiles and distinct counts using mergeable, bounded-size sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.columns import is_positive_finite
from marketlake.functions.time import valid_date
from marketlake.operators.series import SERIES_KEYS

# 2**14 hashes per sketch: exact up to that many values, then a standard error of 0.8 percent.
_SKETCH_BITS = 14


def price_quantiles(silver: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate daily 5th, 50th and 95th price percentiles, with rank error up to 1 / `accuracy`."""
    has_currency_and_date = (
        F.col("vs_currency").isNotNull() & F.col("ingest_date").isNotNull()
    )
    levels = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    quantiles = F.percentile_approx("current_price", list(levels.values()), accuracy)
    return (
        silver.filter(has_currency_and_date & is_positive_finite("current_price"))
        .groupBy(*SERIES_KEYS, "ingest_date")
        .agg(
            F.count("*").alias("price_count"),
            *(quantiles[i].alias(name) for i, name in enumerate(levels)),
        )
    )


def daily_summaries(silver: DataFrame) -> DataFrame:
    """Compute the row count and sketches of coin ids and poll times for each valid date.

    Theta sketches keep the smallest hashes, so row order and duplicates do not affect estimates.
    """

    def build_sketch(column_name: str) -> Column:
        # Sketches skip empty strings. Adding a prefix counts them while preserving nulls.
        return F.theta_sketch_agg(F.concat(F.lit("="), column_name), _SKETCH_BITS)

    return (
        silver.filter(valid_date(F.col("ingest_date")).isNotNull())
        .groupBy("ingest_date")
        .agg(
            F.count("*").alias("row_count"),
            build_sketch("id").alias("coin_sketch"),
            build_sketch("ingest_ts_utc").alias("poll_sketch"),
        )
    )


def distinct_counts(summaries: DataFrame) -> DataFrame:
    """Estimate daily and trailing seven-day distinct coin and poll counts from daily summaries."""
    is_same_day = F.col("days_later") == 0

    def estimate_daily(sketch_col: str) -> Column:
        return F.max(F.when(is_same_day, F.theta_sketch_estimate(sketch_col)))

    def estimate_weekly(sketch_col: str) -> Column:
        return F.theta_sketch_estimate(F.theta_union_agg(sketch_col, _SKETCH_BITS))

    window_end = F.date_add(F.col("ingest_date").cast("date"), "days_later").cast(
        "string"
    )
    return (
        summaries.withColumn("days_later", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .groupBy(window_end.alias("ingest_date"))
        .agg(
            F.max(F.when(is_same_day, F.col("row_count"))).alias("row_count"),
            estimate_daily("coin_sketch").alias("coins"),
            estimate_daily("poll_sketch").alias("polls"),
            estimate_weekly("coin_sketch").alias("coins_7d"),
            estimate_weekly("poll_sketch").alias("polls_7d"),
        )
        .filter(F.col("row_count").isNotNull())
    )
