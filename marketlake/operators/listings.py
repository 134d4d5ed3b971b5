"""Rankings within the provider's market listings, each identified by timestamp and currency."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.columns import is_positive_finite
from marketlake.operators.ranking import top_per_group
from marketlake.sources.scratch import materialize

LISTING_KEYS = ["listed_at", "vs_currency"]
PAGE_SIZE = 250


def page_by_market_cap(
    listings: DataFrame, per_page: int = PAGE_SIZE, page: int = 1
) -> DataFrame:
    """Return one page of each listing, ordered by market cap desc, id, price desc, nulls last."""
    if per_page < 1 or page < 1:
        raise ValueError("per_page and page must be at least 1")
    valid_listings = listings.filter(F.col("id").isNotNull())
    order_by = [
        F.desc_nulls_last("market_cap"),
        "id",
        F.desc_nulls_last("current_price"),
    ]
    return (
        top_per_group(valid_listings, LISTING_KEYS, order_by, per_page * page, "place")
        .filter(F.col("place") > per_page * (page - 1))
        .select(*LISTING_KEYS, "place", "id", "current_price", "market_cap")
    )


def market_dominance(listings: DataFrame) -> DataFrame:
    """Compute total market cap, top coins' shares and the sum of squared shares per listing."""
    coins = _max_cap_per_coin(listings)
    listing_totals = coins.groupBy(*LISTING_KEYS).agg(
        F.count("*").alias("coin_count"),
        F.sum("cap").alias("total_market_cap"),
        F.sum(F.col("cap") * F.col("cap")).alias("squares"),
    )
    leaders = (
        _top_by_cap(coins, 10)
        .groupBy(*LISTING_KEYS)
        .agg(
            F.min_by("id", "place").alias("leader_id"),
            F.max("cap").alias("leader_cap"),
            F.sum("cap").alias("top10_cap"),
        )
    )
    total_cap = F.col("total_market_cap")
    return listing_totals.join(leaders, LISTING_KEYS).select(
        *LISTING_KEYS,
        "coin_count",
        total_cap,
        "leader_id",
        (F.col("leader_cap") / total_cap).alias("leader_share"),
        (F.col("top10_cap") / total_cap).alias("top10_share"),
        (F.col("squares") / total_cap / total_cap).alias("concentration"),
    )


def page_changes(listings: DataFrame, per_page: int = PAGE_SIZE) -> DataFrame:
    """Find coins that entered, left or moved within page 1 since the currency's previous listing."""
    pages = materialize(_top_by_cap(_max_cap_per_coin(listings), per_page).drop("cap"))
    next_listed_at = F.lead("listed_at").over(
        Window.partitionBy("vs_currency").orderBy("listed_at")
    )
    next_listings = pages.filter(F.col("place") == 1).select(
        *LISTING_KEYS, next_listed_at.alias("following")
    )
    previous_pages = pages.join(
        next_listings.filter(F.col("following").isNotNull()), LISTING_KEYS
    ).select(
        F.col("following").alias("listed_at"),
        "vs_currency",
        "id",
        F.col("place").alias("previous_place"),
    )
    rank = F.col("place")
    previous_rank = F.col("previous_place")
    movement = (
        F.when(previous_rank.isNull(), "entered")
        .when(rank.isNull(), "left")
        .when(rank < previous_rank, "up")
        .otherwise("down")
    )
    return (
        pages.join(previous_pages, [*LISTING_KEYS, "id"], "full")
        .filter(~rank.eqNullSafe(previous_rank))
        .withColumn("movement", movement)
    )


def _max_cap_per_coin(listings: DataFrame) -> DataFrame:
    """Deduplicate coins per listing, keeping the largest positive finite market cap as `cap`."""
    has_listing_keys = F.col("listed_at").isNotNull() & F.col("vs_currency").isNotNull()
    return (
        listings.filter(
            has_listing_keys
            & F.col("id").isNotNull()
            & is_positive_finite("market_cap")
        )
        .groupBy(*LISTING_KEYS, "id")
        .agg(F.max("market_cap").alias("cap"))
    )


def _top_by_cap(coins: DataFrame, limit: int) -> DataFrame:
    return top_per_group(coins, LISTING_KEYS, [F.desc("cap"), "id"], limit, "place")
