"""The cap-weighted market index and per-coin beta. See `operators.series` for terminology."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.columns import (
    if_positive_finite,
    pearson,
    has_multiple_values,
)
from marketlake.operators.joins import prepare_join_side
from marketlake.operators.series import (
    MARKET_HOUR_KEYS,
    SERIES_KEYS,
    hourly_closes,
    previous_hour_value,
    with_log_return,
)
from marketlake.sources.scratch import materialize


def index_members(silver: DataFrame) -> DataFrame:
    """Select hourly returns that have a `weight`: the series' max market cap in the prior hour."""
    closes = hourly_closes(silver, F.max(if_positive_finite("market_cap")).alias("cap"))
    return (
        with_log_return(closes)
        .withColumn("weight", previous_hour_value("cap"))
        .filter(F.col("log_return").isNotNull() & F.col("weight").isNotNull())
        .select(*SERIES_KEYS, "hour_start", "log_return", "weight")
    )


def cap_weighted_index(silver: DataFrame, base_level: float = 100.0) -> DataFrame:
    """Compute the cap-weighted return, chained index level and breadth per currency and hour."""
    hourly_market = (
        index_members(silver)
        .groupBy(*MARKET_HOUR_KEYS)
        .agg(
            F.count("*").alias("member_count"),
            F.count_if(F.col("log_return") > 0).alias("advancers"),
            F.count_if(F.col("log_return") < 0).alias("decliners"),
            _market_return(),
        )
    )
    cumulative_return = F.sum("market_return").over(
        Window.partitionBy("vs_currency").orderBy("hour_start")
    )
    return hourly_market.withColumn(
        "index_level", base_level * F.exp(cumulative_return)
    )


def market_beta(silver: DataFrame, min_hours: int = 24) -> DataFrame:
    """Compute each series' beta and correlation against its currency's index while a member."""
    members = materialize(index_members(silver))
    market_returns = members.groupBy(*MARKET_HOUR_KEYS).agg(_market_return())
    beta = F.try_divide(
        F.covar_pop("log_return", "market_return"), F.var_pop("market_return")
    )
    return (
        members.join(prepare_join_side(market_returns), MARKET_HOUR_KEYS)
        .groupBy(*SERIES_KEYS)
        .agg(
            F.count("*").alias("hour_count"),
            F.when(has_multiple_values("market_return"), beta).alias("beta"),
            pearson("log_return", "market_return").alias("correlation"),
        )
        .filter(F.col("hour_count") >= min_hours)
    )


def _market_return() -> Column:
    weighted_mean = F.sum(F.col("weight") * F.col("log_return")) / F.sum("weight")
    return weighted_mean.alias("market_return")
