"""Exchange rates implied by quotes, and currency conversion of historical metrics.

See `operators.series` for terminology.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.columns import if_positive_finite, evaluate_once
from marketlake.functions.time import HOUR, floor_time, utc_date
from marketlake.operators.aggregates import (
    AMOUNT_TOTALS,
    VALUE_COUNTS,
    metric_columns,
    merge_totals_aggs,
    totals_aggs,
)
from marketlake.operators.joins import prepare_join_side
from marketlake.operators.quote_time import filed_time, stated_time
from marketlake.operators.ranking import exact_median
from marketlake.operators.series import MARKET_HOUR_KEYS, hourly_closes
from marketlake.sources.scratch import materialize


def implied_exchange_rates(silver: DataFrame, base_currency: str = "usd") -> DataFrame:
    """Compute hourly exchange rates, in units of each currency per unit of `base_currency`.

    Each coin with a close in both currencies implies a rate. The result is the exact median of
    those rates, which is robust to bad ticks.
    """
    return _median_rates(hourly_closes(silver), base_currency).select(
        *MARKET_HOUR_KEYS,
        F.col("size").alias("coin_count"),
        F.col("median").alias(f"units_per_{base_currency}"),
        F.col("least").alias("min_rate"),
        F.col("greatest").alias("max_rate"),
    )


def converted_daily_metrics(silver: DataFrame, base_currency: str = "usd") -> DataFrame:
    """Compute Gold metrics per coin and UTC day, with all amounts converted to `base_currency`.

    Unlike the daily Gold table, this does not mix currencies in its averages. Each quote is
    converted at the latest rate for its currency as of its hour. `record_count` includes every
    quote, even those without a valid price, and quotes without a timestamp get a null date.
    `converted_count` counts the converted quotes. `unconverted_count` counts those with no rate,
    which are excluded from the amounts.
    """
    hour_start = floor_time(F.coalesce(stated_time(), filed_time()), HOUR)
    hourly_totals = materialize(
        silver.withColumn("hour_start", evaluate_once(hour_start))
        .groupBy(*MARKET_HOUR_KEYS, "id")
        .agg(*totals_aggs())
    )
    currency_window = Window.partitionBy("vs_currency").orderBy("hour_start")
    rates = (
        hourly_totals.select(*MARKET_HOUR_KEYS)
        .distinct()
        .join(
            _median_rates(hourly_closes(silver), base_currency),
            MARKET_HOUR_KEYS,
            "left",
        )
        .select(
            *MARKET_HOUR_KEYS,
            F.last(if_positive_finite("median"), True)
            .over(currency_window)
            .alias("rate"),
        )
    )
    rate = F.when(F.col("vs_currency") == base_currency, 1.0).otherwise(F.col("rate"))

    def count_quotes_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("record_count")).otherwise(0))

    return (
        hourly_totals.join(prepare_join_side(rates), MARKET_HOUR_KEYS, "left")
        .withColumns({name: F.col(name) / rate for name in AMOUNT_TOTALS})
        .withColumns({name: F.nvl2(rate, name, F.lit(0)) for name in VALUE_COUNTS})
        .groupBy("id", utc_date("hour_start").alias("quote_date"))
        .agg(
            count_quotes_if(F.col("rate").isNotNull()).alias("converted_count"),
            count_quotes_if(rate.isNull()).alias("unconverted_count"),
            *merge_totals_aggs(),
        )
        .select(
            "id",
            "quote_date",
            *metric_columns(),
            "converted_count",
            "unconverted_count",
        )
    )


def _median_rates(closes: DataFrame, base_currency: str) -> DataFrame:
    close_if_base = F.when(F.col("vs_currency") == base_currency, F.col("close_price"))
    base_close = F.max(close_if_base).over(Window.partitionBy("id", "hour_start"))
    rates = closes.select(
        *MARKET_HOUR_KEYS, (F.col("close_price") / base_close).alias("rate")
    ).filter((F.col("vs_currency") != base_currency) & F.col("rate").isNotNull())
    return exact_median(materialize(rates), MARKET_HOUR_KEYS, "rate")
