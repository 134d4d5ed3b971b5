"""Coin symbol and name history, and families of coins connected by shared tickers."""

import string
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.time import floor_time
from marketlake.operators.graph import connected_components, with_component
from marketlake.operators.joins import prepare_join_side
from marketlake.operators.quote_time import with_quote_time
from marketlake.operators.series import SLICE_WIDTH
from marketlake.sources.scratch import materialize


def identity_history(
    silver: DataFrame, slice_width: timedelta = SLICE_WIDTH
) -> DataFrame:
    """Build an SCD Type 2 history with one numbered version per change of a coin's symbol or name.

    Conflicts at the same timestamp resolve to the maximum (symbol, name) pair. Changes are detected
    within time slices and numbered from one summary row per slice, so even a heavily quoted coin
    whose name changes on every poll is never processed in a single task.
    """
    slice_time_window = Window.partitionBy("slice", "id").orderBy("valid_from")
    previous_identity = F.lag("identity").over(slice_time_window)
    candidates = materialize(
        with_quote_time(
            silver.filter(F.col("symbol").isNotNull() & F.col("name").isNotNull())
        )
        .groupBy(F.col("quote_time").alias("valid_from"), "id")
        .agg(F.max(F.struct("symbol", "name")).alias("identity"))
        .withColumn("slice", floor_time("valid_from", slice_width))
        .withColumn("changed", previous_identity != F.col("identity"))
        .filter(F.col("changed").isNull() | F.col("changed"))
    )

    # A slice's first row is a change only if it differs from the previous slice's last row.
    coin_window = Window.partitionBy("id").orderBy("slice")
    previous_slice_identity = F.lag("ends_as").over(coin_window)
    later_slices_window = (
        Window.partitionBy("id")
        .orderBy(F.desc("slice"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    change_count = F.col("inner_changes") + F.col("opens_with_change").cast("long")
    first_change_time = F.when(F.col("opens_with_change"), F.col("opens_at")).otherwise(
        F.col("first_inner_change")
    )
    slice_summaries = (
        candidates.groupBy("id", "slice")
        .agg(
            F.min("valid_from").alias("opens_at"),
            F.min_by("identity", "valid_from").alias("opens_as"),
            F.max_by("identity", "valid_from").alias("ends_as"),
            F.count_if("changed").alias("inner_changes"),
            F.min(F.when(F.col("changed"), F.col("valid_from"))).alias(
                "first_inner_change"
            ),
        )
        .withColumn(
            "opens_with_change", ~F.col("opens_as").eqNullSafe(previous_slice_identity)
        )
        .filter(change_count > 0)
        .select(
            "id",
            "slice",
            "opens_with_change",
            (F.sum(change_count).over(coin_window) - change_count).alias(
                "earlier_versions"
            ),
            F.min(first_change_time).over(later_slices_window).alias("next_change"),
        )
    )

    version_number = F.col("earlier_versions") + F.row_number().over(slice_time_window)
    return (
        candidates.join(slice_summaries, ["id", "slice"])
        .filter(F.coalesce("changed", "opens_with_change"))
        .select(
            "id",
            version_number.cast("int").alias("version_number"),
            "identity.*",
            "valid_from",
            F.coalesce(
                F.lead("valid_from").over(slice_time_window), "next_change"
            ).alias("valid_to"),
        )
    )


def ticker_families(coin_symbols: DataFrame) -> DataFrame:
    """Group coin ids that are connected, directly or transitively, by ever having shared a symbol.

    `coin_symbols` must have `id` and `symbol` columns. Symbol matching ignores ASCII case. Each id
    gets an edge only to the minimum id for each of its symbols, which avoids an all-pairs join.
    """
    ticker = F.translate("symbol", string.ascii_uppercase, string.ascii_lowercase)
    coin_tickers = materialize(
        coin_symbols.filter((F.col("id") != "") & (F.col("symbol") != ""))
        .select("id", ticker.alias("ticker"))
        .distinct()
    )
    min_ids = coin_tickers.groupBy("ticker").agg(F.min("id").alias("first_holder"))
    edges = coin_tickers.join(prepare_join_side(min_ids), "ticker").select(
        "id", "first_holder"
    )
    coins = coin_tickers.groupBy("id").agg(F.count("*").alias("symbol_count"))
    return with_component(coins, "id", connected_components(edges)).select(
        "id",
        F.col("root").alias("family_id"),
        F.col("size").alias("family_size"),
        "symbol_count",
    )
