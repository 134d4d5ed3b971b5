"""Quote filtering, request planning, freshness checks and performance for poller watchlists."""

from collections.abc import Iterable
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.columns import requested_coins
from marketlake.functions.time import HOUR, to_micros, micros_between
from marketlake.operators.joins import prepare_join_side
from marketlake.operators.listings import PAGE_SIZE
from marketlake.operators.quote_time import with_quote_time
from marketlake.operators.series import SERIES_KEYS, daily_closes
from marketlake.sources.scratch import materialize


def watchlist_members(watchlists: DataFrame) -> DataFrame:
    """Explode each watchlist into one row per tracked coin, with the watchlist's currency."""
    return watchlists.filter(F.col("vs_currency").isNotNull()).select(
        "watchlist_id",
        F.explode(requested_coins("requested_ids")).alias("id"),
        "vs_currency",
    )


def tracked_coins(watchlists: DataFrame) -> DataFrame:
    """Count the watchlists that track each coin and currency."""
    return (
        watchlist_members(watchlists)
        .groupBy(*SERIES_KEYS)
        .agg(F.count("*").alias("watchlist_count"))
    )


def select_coins(
    quotes: DataFrame, coin_ids: Iterable[str], currency: str
) -> DataFrame:
    """Filter quotes to one poller's coins and currency. The predicate is pushed down to the scan."""
    return quotes.filter(
        F.col("id").isin(list(coin_ids)) & (F.col("vs_currency") == currency)
    )


def select_tracked(quotes: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Return quotes whose coin and currency are on any watchlist, adding `watchlist_count`."""
    tracked = prepare_join_side(tracked_coins(watchlists))
    return quotes.join(tracked, SERIES_KEYS).select(*quotes.columns, "watchlist_count")


def plan_requests(watchlists: DataFrame, per_page: int = PAGE_SIZE) -> DataFrame:
    """Batch the distinct tracked coins into the fewest requests of at most `per_page` coins.

    Coins are assigned to requests in id hash order, so each of the 4,096 hash buckets can number
    its rows independently, offset by the cumulative count of the preceding buckets.
    """
    bucket_keys = ["vs_currency", "bucket"]
    coins = tracked_coins(watchlists).withColumn(
        "bucket", F.substring(F.md5("id"), 1, 3)
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy("vs_currency").orderBy("bucket")
    )
    offsets = (
        coins.groupBy(*bucket_keys)
        .count()
        .withColumn("offset", cumulative_count - F.col("count"))
    )
    bucket_window = Window.partitionBy(*bucket_keys).orderBy(F.md5("id"), "id")
    return (
        coins.withColumn("place", F.row_number().over(bucket_window))
        .join(offsets, bucket_keys)
        .withColumn(
            "request_number", F.ceil((F.col("offset") + F.col("place")) / per_page)
        )
        .groupBy("vs_currency", "request_number")
        .agg(
            F.array_join(F.sort_array(F.collect_list("id")), ",").alias(
                "requested_ids"
            ),
            F.count("*").alias("coin_count"),
            F.sum("watchlist_count").alias("entries_served"),
        )
    )


def tracked_freshness(
    silver: DataFrame, watchlists: DataFrame, max_age: timedelta = HOUR
) -> DataFrame:
    """Classify each tracked coin as `fresh`, `stale` or `never` quoted.

    Age is measured against the latest quote time in all of Silver, so reruns are deterministic.
    """
    latest_times = materialize(
        with_quote_time(silver)
        .groupBy(*SERIES_KEYS)
        .agg(F.max("quote_time").alias("last_time"))
    )
    age_micros = micros_between(
        "last_time", latest_times.agg(F.max("last_time")).scalar()
    )
    status = (
        F.when(F.col("last_time").isNull(), "never")
        .when(age_micros > to_micros(max_age), "stale")
        .otherwise("fresh")
    )
    return (
        tracked_coins(watchlists)
        .join(latest_times, SERIES_KEYS, "left")
        .withColumn("status", status)
    )


def basket_performance(silver: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Compute each watchlist's equal-weighted daily growth and its best and worst performers."""
    growth = F.col("growth")
    daily_growth = (
        daily_closes(silver)
        .filter(growth.isNotNull())
        .select(*SERIES_KEYS, "quote_date", growth)
    )
    return (
        watchlist_members(watchlists)
        .join(prepare_join_side(daily_growth), SERIES_KEYS)
        .groupBy("watchlist_id", "quote_date")
        .agg(
            F.count("*").alias("coin_count"),
            F.avg(growth).alias("mean_growth"),
            F.min(F.struct(-growth, "id"))["id"].alias("best_id"),
            F.min(F.struct(growth, "id"))["id"].alias("worst_id"),
        )
    )
