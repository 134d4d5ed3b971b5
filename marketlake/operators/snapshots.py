"""Latest-quote snapshots per coin: full rebuild, incremental upsert and end-of-day history.

Timestamp ties are broken by the Silver columns, descending with nulls last, so results do not
depend on input order. Each task shuffles only its local top rows per coin, regardless of how
many rows the coin has.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.time import utc_date
from marketlake.operators.quote_time import with_quote_time
from marketlake.operators.ranking import top_per_group
from marketlake.schemas import SILVER_SCHEMA, require_columns
from marketlake.sources.scratch import materialize

SNAPSHOT_REQUIRED_COLUMNS = ("id", "ingest_ts_utc")


def latest_snapshot(quotes: DataFrame) -> DataFrame:
    """Return the latest row for each coin. Nulls are not filled from older rows."""
    timed_quotes = with_quote_time(require_columns(quotes, SNAPSHOT_REQUIRED_COLUMNS))
    return top_per_group(
        timed_quotes, ["id"], _latest_first_order(timed_quotes), 1, "_rank"
    ).select(*quotes.columns)


def merge_snapshot(
    existing: DataFrame, incoming: DataFrame, is_replaced: Column | None = None
) -> DataFrame:
    """Upsert `incoming` into the snapshot, adding a `merge_action` of inserted, updated or kept.

    `is_replaced` flags existing rows in partitions that `incoming` overwrites. Such a row is
    `withdrawn` if no incoming row is at least as recent; the coin's latest row must then be
    looked up in the history.
    """
    candidates = with_quote_time(
        existing.withColumn("_stored", F.lit(True)).unionByName(
            latest_snapshot(incoming.select(*existing.columns)).withColumn(
                "_stored", F.lit(False)
            )
        )
    )
    coin_window = Window.partitionBy("id").orderBy(
        *_latest_first_order(existing), F.desc("_stored")
    )
    row_struct = F.struct(*existing.columns)
    matches_incoming = row_struct.eqNullSafe(F.lead(row_struct).over(coin_window))
    is_withdrawn = (
        F.lit(False) if is_replaced is None else is_replaced & ~matches_incoming
    )
    action = (
        F.when(F.col("_stored"), F.when(is_withdrawn, "withdrawn").otherwise("kept"))
        .when(F.lead("_stored").over(coin_window), "updated")
        .otherwise("inserted")
    )
    return (
        candidates.withColumns(
            {"_rank": F.row_number().over(coin_window), "merge_action": action}
        )
        .filter(F.col("_rank") == 1)
        .select(*existing.columns, "merge_action")
    )


def recent_quotes(quotes: DataFrame, count: int = 12) -> DataFrame:
    """Return the latest `count` quotes per coin. `recency` 1 is the row in the latest snapshot."""
    ranked = top_per_group(
        with_quote_time(quotes), ["id"], _latest_first_order(quotes), count, "recency"
    )
    return ranked.select(
        "id", "recency", "quote_time", "vs_currency", "symbol", "current_price"
    )


def end_of_day_snapshots(quotes: DataFrame) -> DataFrame:
    """Return the snapshot as of the end of each UTC date that has a quote for any coin."""
    output_columns = [
        "id",
        "quote_time",
        "vs_currency",
        "symbol",
        "current_price",
        "market_cap",
    ]
    dated_quotes = with_quote_time(quotes).withColumn("day", utc_date("quote_time"))
    daily_latest = materialize(
        top_per_group(
            dated_quotes, ["id", "day"], _latest_first_order(quotes), 1, "_rank"
        ).select("day", *output_columns)
    )
    calendar = daily_latest.agg(F.sort_array(F.collect_set("day"))).scalar()
    next_position = F.lead("position").over(
        Window.partitionBy("id").orderBy("position")
    )
    effective_date_count = F.coalesce("replaced_at", F.size(calendar) + 1) - F.col(
        "position"
    )
    snapshot_date = F.explode(F.slice(calendar, "position", effective_date_count))
    return (
        daily_latest.withColumn(
            "position", F.array_position(calendar, F.col("day")).cast("int")
        )
        .withColumn("replaced_at", next_position)
        .select(snapshot_date.alias("snapshot_date"), *output_columns)
    )


def _latest_first_order(df: DataFrame) -> list[Column]:
    available_columns = set(df.columns)
    tie_breakers = (name for name in SILVER_SCHEMA.names if name in available_columns)
    return [F.desc_nulls_last(name) for name in ("quote_time", *tie_breakers)]
