"""Queries that compare coins with each other and with the overall market."""

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators import (
    correlation,
    currencies,
    listings,
    market,
    neighbours,
    trends,
    watchlists,
)
from marketlake.sources.datasets import read_table


def select_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter market listings to rows tracked by at least one watchlist."""
    market_listings = read_table(spark, data_dir, "market_listings")
    return watchlists.select_tracked(
        market_listings, read_table(spark, data_dir, "watchlists")
    )


def watchlist_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each watchlist's daily growth and its best and worst performers."""
    quotes = read_table(spark, data_dir, "silver_quotes")
    return watchlists.basket_performance(
        quotes, read_table(spark, data_dir, "watchlists")
    )


def top_by_market_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 250 rows by market cap in each listing."""
    return listings.page_by_market_cap(read_table(spark, data_dir, "market_listings"))


def top_page_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find coins that enter, leave or change rank in the top 250 between listings."""
    return listings.page_changes(read_table(spark, data_dir, "market_listings"))


def market_dominance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listing's total market cap and the share held by the largest coins."""
    return listings.market_dominance(read_table(spark, data_dir, "market_listings"))


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 gainers and losers per day and currency."""
    return trends.top_movers(read_table(spark, data_dir, "silver_quotes"))


def cap_weighted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an hourly market-cap-weighted index per currency."""
    return market.cap_weighted_index(read_table(spark, data_dir, "silver_quotes"))


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's beta against the market index for its currency."""
    return market.market_beta(read_table(spark, data_dir, "silver_quotes"))


def implied_exchange_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive hourly exchange rates to USD from coins quoted in both currencies."""
    return currencies.implied_exchange_rates(
        read_table(spark, data_dir, "silver_quotes")
    )


def daily_aggregates_in_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily metrics per coin, converting quotes in other currencies to USD."""
    return currencies.converted_daily_metrics(
        read_table(spark, data_dir, "silver_quotes")
    )


def top_coin_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of hourly returns for the 100 largest coins per currency."""
    return correlation.top_coin_correlations(
        read_table(spark, data_dir, "silver_quotes")
    )


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group coins with correlated price movements."""
    return correlation.comovement_groups(read_table(spark, data_dir, "silver_quotes"))


def approx_similar_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each coin's five approximate nearest neighbours by hourly returns."""
    return neighbours.similar_coins(read_table(spark, data_dir, "silver_quotes"))
