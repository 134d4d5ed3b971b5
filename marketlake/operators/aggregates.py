"""Gold metrics: average, max and min price, average volume, average market cap and row count.

Metrics are derived from totals (partial aggregates: sums, counts, min and max). Totals merge
exactly, so a finer grain rolls up to a coarser one without rescanning Silver or averaging averages.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.time import valid_date
from marketlake.schemas import DAILY_KEY_SCHEMA, HOURLY_KEY_SCHEMA, require_columns

_AVG_SOURCE_COLUMNS = {
    "avg_price": "current_price",
    "avg_total_volume": "total_volume",
    "avg_market_cap": "market_cap",
}
DAILY_INPUT_COLUMNS = (*DAILY_KEY_SCHEMA.names, *_AVG_SOURCE_COLUMNS.values())
HOURLY_INPUT_COLUMNS = (*HOURLY_KEY_SCHEMA.names, *_AVG_SOURCE_COLUMNS.values())
QUOTE_INPUT_COLUMNS = ("id", "symbol", *_AVG_SOURCE_COLUMNS.values())
# The totals that hold monetary amounts, and the non-null counts used to compute the averages.
AMOUNT_TOTALS = (
    *(f"{name}_sum" for name in _AVG_SOURCE_COLUMNS.values()),
    "max_price",
    "min_price",
)
VALUE_COUNTS = tuple(f"{name}_count" for name in _AVG_SOURCE_COLUMNS.values())


def totals_aggs() -> list[Column]:
    """Return the expressions that aggregate Silver rows into totals."""
    amounts = {
        name: F.col(name).try_cast("double") for name in _AVG_SOURCE_COLUMNS.values()
    }
    return [
        *(F.sum(amount).alias(f"{name}_sum") for name, amount in amounts.items()),
        *(F.count(amount).alias(f"{name}_count") for name, amount in amounts.items()),
        F.max(amounts["current_price"]).alias("max_price"),
        F.min(amounts["current_price"]).alias("min_price"),
        F.count("*").alias("record_count"),
    ]


def merge_totals_aggs() -> list[Column]:
    """Return the expressions that roll totals up to a coarser grain."""
    additive_cols = [
        f"{name}_{suffix}"
        for suffix in ("sum", "count")
        for name in _AVG_SOURCE_COLUMNS.values()
    ]
    return [
        *(F.sum(name).alias(name) for name in additive_cols),
        F.max("max_price").alias("max_price"),
        F.min("min_price").alias("min_price"),
        F.sum("record_count").alias("record_count"),
    ]


def metric_columns() -> list[Column | str]:
    """Derive the six metrics from totals. Nulls are ignored; a metric with no values is null."""
    price, volume, cap = (
        F.try_divide(f"{name}_sum", f"{name}_count").alias(avg_name)
        for avg_name, name in _AVG_SOURCE_COLUMNS.items()
    )
    return [price, "max_price", "min_price", volume, cap, "record_count"]


def hourly_aggregates(silver: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Compute metrics per id, symbol, date and integer hour, dropping rows missing any of these.

    Currencies are averaged together unless `vs_currency` is in `extra_keys`.
    """
    keys = [*HOURLY_KEY_SCHEMA.names, *extra_keys]
    valid_df = _with_hour_number(
        _filter_valid_keys(
            require_columns(silver, [*HOURLY_INPUT_COLUMNS, *extra_keys])
        )
    )
    grouped = valid_df.filter(F.col("ingest_hour").isNotNull()).groupBy(*keys)
    return grouped.agg(*totals_aggs()).select(*keys, *metric_columns())


def daily_aggregates(silver: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Compute metrics per id, symbol and date, including rows with an unparseable hour."""
    keys = [*DAILY_KEY_SCHEMA.names, *extra_keys]
    valid_df = _filter_valid_keys(
        require_columns(silver, [*DAILY_INPUT_COLUMNS, *extra_keys])
    )
    return valid_df.groupBy(*keys).agg(*totals_aggs()).select(*keys, *metric_columns())


def hour_totals(silver: DataFrame) -> DataFrame:
    """Compute the hourly totals used by both Gold grains. Unparseable hours are kept as null."""
    valid_df = _with_hour_number(
        _filter_valid_keys(require_columns(silver, HOURLY_INPUT_COLUMNS))
    )
    return valid_df.groupBy(*HOURLY_KEY_SCHEMA.names).agg(*totals_aggs())


def merge_hour_totals(parts: DataFrame) -> DataFrame:
    """Merge a union of `hour_totals` results into one row per hourly key."""
    return parts.groupBy(*HOURLY_KEY_SCHEMA.names).agg(*merge_totals_aggs())


def hourly_from_totals(totals: DataFrame) -> DataFrame:
    """Derive `hourly_aggregates` from a single `hour_totals` result."""
    return totals.filter(F.col("ingest_hour").isNotNull()).select(
        *HOURLY_KEY_SCHEMA.names, *metric_columns()
    )


def daily_from_totals(parts: DataFrame) -> DataFrame:
    """Derive `daily_aggregates` from one or more `hour_totals` results."""
    keys = DAILY_KEY_SCHEMA.names
    return (
        parts.groupBy(*keys).agg(*merge_totals_aggs()).select(*keys, *metric_columns())
    )


def period_rollup(silver: DataFrame) -> DataFrame:
    """Roll up metrics per coin and currency by day, week (starting Monday), month and all time."""
    day_totals = (
        silver.filter(F.col("vs_currency").isNotNull())
        .groupBy("id", "vs_currency", "ingest_date")
        .agg(*totals_aggs())
        .withColumn("day", valid_date(F.col("ingest_date")))
        .filter(F.col("day").isNotNull())
    )
    periods = {
        "day": F.col("day"),
        "week": F.trunc("day", "week"),
        "month": F.trunc("day", "month"),
        "all": F.lit(None).cast("date"),
    }
    period_structs = F.array(
        *(
            F.struct(F.lit(g).alias("grain"), start.alias("period"))
            for g, start in periods.items()
        )
    )
    return (
        day_totals.select("*", F.inline(period_structs))
        .groupBy("id", "vs_currency", "grain", "period")
        .agg(
            F.coalesce("period", F.min("day")).alias("period_start"),
            *merge_totals_aggs(),
        )
        .select("id", "vs_currency", "grain", "period_start", *metric_columns())
    )


def _filter_valid_keys(silver: DataFrame) -> DataFrame:
    # An empty date is written to the null partition, so treat it as null before writing too.
    return silver.withColumns(
        {name: F.col(name).cast("string") for name in DAILY_KEY_SCHEMA.names}
    ).filter(
        F.col("id").isNotNull()
        & F.col("symbol").isNotNull()
        & (F.col("ingest_date") != "")
    )


def _with_hour_number(df: DataFrame) -> DataFrame:
    return df.withColumn("ingest_hour", F.col("ingest_hour").try_cast("int"))
