"""Queries that fit a model to the quote history and apply it."""

from pyspark.sql import DataFrame, SparkSession

from marketlake.models import anomalies, clusters, factors, next_hour, volatility
from marketlake.plans.workspace import create_empty_lake
from marketlake.sources.datasets import read_table
from marketlake.sources.table import store


def next_hour_price_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each series' next hourly close from its latest return."""
    return next_hour.forecast_next_hour(read_table(spark, data_dir, "silver_quotes"))


def volatility_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and actual volatility for the last three days, training on earlier days."""
    quotes = read_table(spark, data_dir, "silver_quotes")
    return volatility.backtest(
        quotes, create_empty_lake(spark).path("models", "volatility")
    )


def coin_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign coins to four clusters, from most stable (0) to most speculative (3)."""
    return clusters.behaviour_clusters(read_table(spark, data_dir, "silver_quotes"))


def market_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write three common factors per currency and return each coin's factor exposures."""
    z_scores = factors.standardised_returns(
        read_table(spark, data_dir, "silver_quotes")
    )
    factor_returns = store(
        factors.factor_returns(z_scores),
        create_empty_lake(spark).path("models", "factors"),
    )
    return factors.factor_exposures(z_scores, factor_returns)


def quote_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quote with its anomaly score and top contributing feature."""
    quotes = read_table(spark, data_dir, "silver_quotes")
    return anomalies.score_quotes(quotes, anomalies.fit_quote_model(quotes))
