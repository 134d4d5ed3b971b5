"""Backtests of trading strategies on historical data. See `operators.series` for terminology."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.time import HOUR, period_number
from marketlake.operators.series import SERIES_KEYS, series_window, hourly_closes


def momentum_backtest(
    silver: DataFrame, lookbacks: Sequence[int] = (1, 24, 168)
) -> DataFrame:
    """Compare a momentum strategy with buy-and-hold for each series and lookback (in hours).

    A period runs from one hourly close to the next, spanning any gaps. The position is held if the
    period starts above the latest close from at least the lookback earlier. Consecutive held
    periods count as one trade. Fees are ignored. All lookbacks share a single sort of the closes.
    """
    window = series_window("hour")
    close = F.col("close_price")
    held_cols = {hours: f"held_{hours}" for hours in lookbacks}

    def is_held(hours: int) -> Column:
        lookback_close = F.last(close).over(
            window.rangeBetween(Window.unboundedPreceding, -hours)
        )
        return F.coalesce(close > lookback_close, F.lit(False))

    def aggregate_metrics(hours: int, held_col: str) -> Column:
        growth = F.when(F.col(held_col), F.col("next_close") / close).otherwise(1.0)
        return F.struct(
            F.lit(hours).alias("lookback_hours"),
            F.count("*").alias("period_count"),
            F.count_if(held_col).alias("held_periods"),
            F.count_if(F.col(held_col) & ~F.col(f"was_{held_col}")).alias(
                "trade_count"
            ),
            F.product(growth).alias("strategy_growth"),
            (F.max_by("next_close", "hour") / F.min_by(close, "hour")).alias(
                "hold_growth"
            ),
        )

    return (
        hourly_closes(silver)
        .withColumn("hour", period_number("hour_start", HOUR))
        .withColumn("next_close", F.lead(close).over(window))
        .withColumns({name: is_held(hours) for hours, name in held_cols.items()})
        .withColumns(
            {
                f"was_{name}": F.lag(name, 1, False).over(window)
                for name in held_cols.values()
            }
        )
        .filter(F.col("next_close").isNotNull())
        .groupBy(*SERIES_KEYS)
        .agg(
            F.array(
                *(aggregate_metrics(*lookback) for lookback in held_cols.items())
            ).alias("outcomes")
        )
        .select(*SERIES_KEYS, F.inline("outcomes"))
    )
