"""One AR(1) model per series, fitted for all series in a single aggregation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.columns import has_multiple_values
from marketlake.functions.time import HOUR, shift_timestamp
from marketlake.operators.series import SERIES_KEYS, hourly_returns, previous_hour_value


def forecast_next_hour(silver: DataFrame, min_pairs: int = 48) -> DataFrame:
    """Regress each hourly return on the previous hour's, and forecast the next hourly close."""
    fits = (
        hourly_returns(silver)
        .withColumn("earlier", previous_hour_value("log_return"))
        .groupBy(*SERIES_KEYS)
        .agg(
            F.count("earlier").alias("pair_count"),
            has_multiple_values("earlier").alias("determined"),
            F.regr_intercept("log_return", "earlier").alias("intercept"),
            F.regr_slope("log_return", "earlier").alias("slope"),
            F.max("hour_start").alias("last_hour"),
            F.max_by("close_price", "hour_start").alias("last_close"),
            F.max_by("log_return", "hour_start").alias("last_return"),
        )
    )
    expected_return = F.col("intercept") + F.col("slope") * F.col("last_return")
    return fits.filter((F.col("pair_count") >= min_pairs) & F.col("determined")).select(
        *SERIES_KEYS,
        "pair_count",
        "intercept",
        "slope",
        shift_timestamp("last_hour", HOUR).alias("forecast_hour"),
        (F.col("last_close") * F.exp(expected_return)).alias("forecast_price"),
    )
