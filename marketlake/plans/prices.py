"""Queries on per-coin price time series."""

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators import backtests, resampling, risk, supply, trends
from marketlake.sources.datasets import read_table


def hourly_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly OHLC candles per coin and currency."""
    return resampling.candles(read_table(spark, data_dir, "silver_quotes"))


def hourly_grid_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each series to an hourly grid, forward-filling prices for hours without quotes."""
    return resampling.hourly_grid(read_table(spark, data_dir, "silver_quotes"))


def time_weighted_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily time-weighted average prices, unbiased by duplicate or irregular polls."""
    return resampling.time_weighted_prices(read_table(spark, data_dir, "silver_quotes"))


def rolling_24h_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing 24-hour high and low at each recorded price."""
    return resampling.rolling_range(read_table(spark, data_dir, "silver_quotes"))


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily closes with percent change, 7-day moving average and consecutive up days."""
    return trends.daily_trend(read_table(spark, data_dir, "silver_quotes"))


def exponential_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' 12-hour and 26-hour exponential moving averages and its trend."""
    return trends.exponential_trend(read_table(spark, data_dir, "silver_quotes"))


def volume_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days where a coin's volume far exceeds its average over the previous seven days."""
    return trends.volume_surges(read_table(spark, data_dir, "silver_quotes"))


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily realized volatility for each series."""
    return risk.realized_volatility(read_table(spark, data_dir, "silver_quotes"))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the largest peak-to-trough decline for each series."""
    return risk.max_drawdown(read_table(spark, data_dir, "silver_quotes"))


def momentum_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a momentum strategy against buy-and-hold for each series."""
    return backtests.momentum_backtest(read_table(spark, data_dir, "silver_quotes"))


def supply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which coins were issued, burned or redenominated."""
    return supply.supply_changes(read_table(spark, data_dir, "market_sweeps"))
