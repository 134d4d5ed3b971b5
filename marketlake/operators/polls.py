"""Poller health metrics: success rates and outages."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.columns import evaluate_once
from marketlake.functions.time import (
    HOUR,
    MINUTE,
    POLL_INTERVAL,
    floor_time,
    to_micros,
    micros_between,
    period_number,
)
from marketlake.operators.envelopes import decode_responses, is_success

OUTAGE_GAP = 15 * MINUTE

_TOO_MANY_REQUESTS = 429


def poll_health(responses: DataFrame) -> DataFrame:
    """Count polls by outcome, items received and five-minute slots covered per poller and UTC hour.

    A successful poll is `good` if it returned a JSON array, and `unusable` otherwise.
    """
    is_rate_limited = F.col("http_status").eqNullSafe(_TOO_MANY_REQUESTS)
    is_usable = F.col("items").isNotNull()
    slot = F.pmod(
        period_number("fetched_at", POLL_INTERVAL), F.lit(HOUR // POLL_INTERVAL)
    )
    slot_bit = F.call_function("shiftleft", F.lit(1), slot.cast("int"))
    return (
        decode_responses(responses)
        .withColumn("items", evaluate_once(F.when(is_success(), F.col("item_count"))))
        .groupBy("watchlist_id", floor_time("fetched_at", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("polls"),
            F.count_if(is_usable).alias("good"),
            F.count_if(is_success() & ~is_usable).alias("unusable"),
            F.count_if(is_rate_limited).alias("rate_limited"),
            F.count_if(~is_success() & ~is_rate_limited).alias("failed"),
            F.coalesce(F.sum("items"), F.lit(0)).alias("items"),
            F.bit_count(F.bit_or(F.when(is_usable, slot_bit).otherwise(0))).alias(
                "slots_covered"
            ),
        )
    )


def failure_bursts(responses: DataFrame, gap: timedelta = OUTAGE_GAP) -> DataFrame:
    """Pre-aggregate each poller's failures into buckets of length `gap`, using the outage schema.

    Failures in one bucket always belong to the same outage, so the merged result is unaffected.
    Even the busiest poller produces at most one row per bucket.
    """
    return (
        responses.filter(~is_success())
        .groupBy("watchlist_id", floor_time("fetched_at", gap).alias("period"))
        .agg(
            F.min("fetched_at").alias("first_failure"),
            F.max("fetched_at").alias("last_failure"),
            F.count("*").alias("failure_count"),
            F.count_if(F.col("http_status") == _TOO_MANY_REQUESTS).alias(
                "rate_limited"
            ),
        )
        .drop("period")
    )


def merge_outages(intervals: DataFrame, gap: timedelta = OUTAGE_GAP) -> DataFrame:
    """Merge each poller's bursts or existing outages that overlap or are at most `gap` apart."""
    poller_window = Window.partitionBy("watchlist_id").orderBy("first_failure")
    previous_end = F.max("last_failure").over(
        poller_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_outage = micros_between(previous_end, "first_failure") > to_micros(gap)
    return (
        intervals.withColumn("starts_outage", starts_outage)
        .withColumn("outage", F.count_if("starts_outage").over(poller_window))
        .groupBy("watchlist_id", "outage")
        .agg(
            F.min("first_failure").alias("first_failure"),
            F.max("last_failure").alias("last_failure"),
            F.sum("failure_count").alias("failure_count"),
            F.sum("rate_limited").alias("rate_limited"),
        )
        .drop("outage")
    )
