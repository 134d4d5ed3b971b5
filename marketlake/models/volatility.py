"""A pooled model across all coins that predicts daily volatility from previous days.

Volatility is the mean absolute hourly return. Log volatility is regressed on its values for the
previous day, week and month, as in Corsi's HAR model (2009). The weekly feature is a median, so it
is robust to a day with a bad tick.
"""

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.columns import median_of_sorted
from marketlake.functions.time import utc_date
from marketlake.operators.series import SERIES_KEYS, series_window, hourly_returns
from marketlake.schemas import DOUBLE, LONG, struct_of
from marketlake.sources.scratch import materialize
from marketlake.sources.table import Table

FEATURES = ["last_day", "last_week", "last_month"]

_MODEL_SCHEMA = struct_of(
    intercept=DOUBLE, **dict.fromkeys(FEATURES, DOUBLE), examples=LONG
)
# Shrink the weights towards predicting `last_week`. The prior is worth a few training examples.
_PRIOR = np.array([0.0, 0.0, 1.0, 0.0])
_RIDGE_PENALTY = 2.0


def daily_volatility_features(silver: DataFrame, min_returns: int = 12) -> DataFrame:
    """Compute the `actual` volatility and lagged `FEATURES` for each valid day of each series.

    A day is valid if it has at least `min_returns` returns, not all zero. `last_day` is null unless
    the previous calendar day is valid.
    """
    daily_df = (
        hourly_returns(silver)
        .groupBy(*SERIES_KEYS, utc_date("hour_start").alias("quote_date"))
        .agg(F.count("*").alias("returns"), F.avg(F.abs("log_return")).alias("actual"))
        .filter((F.col("returns") >= min_returns) & (F.col("actual") > 0))
    )
    window = series_window(F.unix_date("quote_date"))
    log_volatility = F.ln("actual")
    week_values = F.sort_array(
        F.collect_list(log_volatility).over(window.rangeBetween(-7, -1))
    )
    return daily_df.withColumn("week", week_values).select(
        *SERIES_KEYS,
        "quote_date",
        "actual",
        F.max(log_volatility).over(window.rangeBetween(-1, -1)).alias("last_day"),
        median_of_sorted(F.col("week")).alias("last_week"),
        F.avg(log_volatility).over(window.rangeBetween(-30, -1)).alias("last_month"),
    )


def train(features_df: DataFrame, model_path: str) -> None:
    """Fit the model to `daily_volatility_features` and save its coefficients as a one-row table.

    A single aggregation computes the cross products for the ridge regression normal equations.
    """
    inputs = [F.lit(1.0), *map(F.col, FEATURES)]
    products = (
        F.nvl(F.sum(a * b), F.lit(0.0))
        for a in inputs
        for b in [*inputs, F.ln("actual")]
    )
    sums = np.reshape(
        features_df.dropna(subset=FEATURES).agg(*products).first(), (len(inputs), -1)
    )
    gram, moments = sums[:, :-1], sums[:, -1]
    weights = np.linalg.solve(
        gram + _RIDGE_PENALTY * np.eye(len(inputs)), moments + _RIDGE_PENALTY * _PRIOR
    )
    field_values = zip(_MODEL_SCHEMA, [*weights.tolist(), float(gram[0, 0])])
    columns = (
        F.lit(value).cast(field.dataType).alias(field.name)
        for field, value in field_values
    )
    Table(model_path, _MODEL_SCHEMA).replace(
        features_df.sparkSession.range(1, numPartitions=1).select(*columns)
    )


def predict(features_df: DataFrame, model_path: str) -> DataFrame:
    """Return the saved model's `predicted` volatility for each day that follows a valid day."""
    weights = (
        features_df.sparkSession.read.schema(_MODEL_SCHEMA).parquet(model_path).first()
    )
    log_volatility = sum(
        (weights[name] * F.col(name) for name in FEATURES), F.lit(weights["intercept"])
    )
    return features_df.dropna(subset=FEATURES).select(
        *SERIES_KEYS, "quote_date", "actual", F.exp(log_volatility).alias("predicted")
    )


def backtest(silver: DataFrame, model_path: str, holdout_days: int = 3) -> DataFrame:
    """Train on all but the latest valid dates, save the model, and predict the holdout dates."""
    features_df = materialize(daily_volatility_features(silver))
    latest = (
        features_df.select("quote_date")
        .distinct()
        .orderBy(F.desc("quote_date"))
        .take(holdout_days)
    )
    is_holdout = F.col("quote_date") >= (
        latest[-1]["quote_date"] if latest else dt.date.max
    )
    train(features_df.filter(~is_holdout), model_path)
    return predict(features_df.filter(is_holdout), model_path)
