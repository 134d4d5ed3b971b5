"""Synthetic hourly price series with a known structure."""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tests.support.rows import time_at, make_quote, make_silver_df


def quotes_with_returns(
    spark: SparkSession, returns: Mapping[str, np.ndarray]
) -> DataFrame:
    """Build one quote per coin and hour from log returns, omitting hours with a NaN return."""
    rows = []
    for coin, coin_returns in returns.items():
        log_returns = np.concatenate([[0.0], coin_returns])
        prices = np.exp(np.nancumsum(log_returns))
        rows += [
            make_quote(coin, time_at(int(h)), prices[h])
            for h in np.flatnonzero(~np.isnan(log_returns))
        ]
    return make_silver_df(spark, *rows)


def sector_returns(
    sectors: int, size: int, hours: int, noise: float
) -> dict[str, np.ndarray]:
    """Generate returns for coins `<sector>-<index>`: sector return plus scaled per-coin noise."""
    rng = np.random.default_rng(11)
    factor_returns = rng.normal(0, 0.01, (sectors, hours))
    return {
        f"{sector:02}-{index:02}": factor_returns[sector]
        + noise * rng.normal(0, 0.01, hours)
        for sector in range(sectors)
        for index in range(size)
    }
