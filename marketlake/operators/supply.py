"""Detect changes in a coin's implied supply (market cap divided by price)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.columns import is_positive_finite
from marketlake.functions.time import utc_date
from marketlake.operators.ranking import exact_median
from marketlake.operators.series import SERIES_KEYS, series_window, priced_quotes


def supply_changes(
    silver: DataFrame, lower_bound: float = 0.95, upper_bound: float = 1.05
) -> DataFrame:
    """Return days where the ratio of a series' supply to its previous value is outside the bounds.

    Daily supply and price are exact medians, which are robust to bad ticks. A change is a
    `redenomination` if supply moved by more than a factor of 1.5 and market cap did not;
    otherwise it is an `issuance` or a `burn`.
    """
    day_keys = [*SERIES_KEYS, "quote_date"]
    price = F.col("current_price")
    measures = F.create_map(
        F.lit("supply"), F.col("market_cap") / price, F.lit("price"), price
    )
    unpivoted = priced_quotes(silver.filter(is_positive_finite("market_cap"))).select(
        *SERIES_KEYS, utc_date("quote_time").alias("quote_date"), F.explode(measures)
    )
    medians = exact_median(unpivoted, [*day_keys, "key"], "value")
    daily_window = series_window("quote_date")

    def ratio_to_previous(column: str) -> Column:
        return F.try_divide(column, F.lag(column).over(daily_window)).alias(
            f"{column}_ratio"
        )

    supply_ratio = F.col("supply_ratio")
    cap_ratio = supply_ratio * F.col("price_ratio")
    is_redenomination = ~supply_ratio.between(2 / 3, 3 / 2) & cap_ratio.between(
        2 / 3, 3 / 2
    )
    change_kind = (
        F.when(is_redenomination, "redenomination")
        .when(supply_ratio > 1, "issuance")
        .otherwise("burn")
    )
    previous_date = F.lag("quote_date").over(daily_window).alias("previous_date")
    return (
        medians.groupBy(*day_keys)
        .pivot("key", ["supply", "price"])
        .max("median")
        .select(
            *day_keys,
            previous_date,
            "supply",
            ratio_to_previous("supply"),
            ratio_to_previous("price"),
        )
        .filter((supply_ratio < lower_bound) | (supply_ratio > upper_bound))
        .withColumn("change_kind", change_kind)
    )
