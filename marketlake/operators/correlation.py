"""Correlations between the hourly returns of coins in the same currency.

Pearson correlation is computed over exactly the hours in which both series have a return. To avoid
a row per candidate pair, each series is packed into one row and assigned to a block. Each task
multiplies the matrices of two blocks (a *tile*) and emits only the filtered results. See
`operators.series` for other terminology.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.columns import if_positive_finite
from marketlake.functions.kernels import (
    correlation_matrices,
    local_connected_components,
)
from marketlake.functions.time import HOUR, period_number
from marketlake.operators.graph import connected_components, with_component
from marketlake.operators.ranking import top_per_group
from marketlake.operators.series import (
    SERIES_KEYS,
    hourly_closes,
    hourly_returns,
    with_log_return,
)
from marketlake.sources.scratch import materialize

BLOCK_SIZE = 1024


def top_coin_correlations(
    silver: DataFrame, top_n: int = 100, min_hours: int = 24
) -> DataFrame:
    """Correlate each currency's `top_n` coins by market cap, returning one row per pair."""
    closes = hourly_closes(silver, F.max(if_positive_finite("market_cap")).alias("cap"))
    series = (
        with_log_return(closes)
        .groupBy(*SERIES_KEYS)
        .agg(F.max("cap").alias("cap"), *_series_array_aggs())
    )
    top_coins = top_per_group(
        series.dropna(subset="cap"),
        ["vs_currency"],
        [F.desc("cap"), "id"],
        top_n,
        "place",
    )

    def compute_correlations(coins: pd.DataFrame) -> pd.DataFrame:
        coins = coins.sort_values("id")
        ids = coins["id"].to_numpy()
        shared_hours, pearson = correlation_matrices(coins, coins)
        a, b = np.nonzero(np.triu(shared_hours >= min_hours, 1))
        return pd.DataFrame(
            {
                "vs_currency": coins["vs_currency"].iloc[0],
                "id_a": ids[a],
                "id_b": ids[b],
                "shared_hours": shared_hours[a, b],
                "correlation": pearson[a, b],
            }
        )

    schema = "vs_currency string, id_a string, id_b string, shared_hours long, correlation double"
    eligible_series = top_coins.where(F.size("hours") >= min_hours)
    return eligible_series.groupBy("vs_currency").applyInPandas(
        compute_correlations, schema
    )


def comovement_groups(
    silver: DataFrame,
    min_correlation: float = 0.8,
    min_hours: int = 72,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Find the exact connected components of the graph of strongly correlated series.

    Each tile emits one row per linked series, with its degree in that tile and its local component
    root, so a large group of near-identical series does not produce a row per edge. Because the
    result is exact, compute cost is still quadratic in the number of concurrently active series.
    """

    def find_tile_components(tile: pd.DataFrame) -> pd.DataFrame:
        tile = tile.sort_values("id", ignore_index=True)
        left, right = (tile[tile["block"] == tile[side]] for side in ("row", "column"))
        shared_hours, pearson = correlation_matrices(left, right)
        adjacency = (shared_hours >= min_hours) & (pearson >= min_correlation)
        a, b = np.nonzero(
            np.triu(adjacency, 1) if len(left) == len(tile) else adjacency
        )
        a = left.index.to_numpy()[a]
        b = right.index.to_numpy()[b]
        nodes, roots = local_connected_components(a, b)
        degrees = np.bincount(np.concatenate([a, b]))[nodes]
        return tile.loc[nodes, SERIES_KEYS].assign(
            anchor=tile["id"].to_numpy()[roots], links=degrees
        )

    series = materialize(comparable_series(silver, min_hours))
    tile_components = materialize(
        overlapping_tiles(series, min_hours, block_size)
        .groupBy("vs_currency", "row", "column")
        .applyInPandas(
            find_tile_components,
            "id string, vs_currency string, anchor string, links long",
        )
    )
    # Prefix node ids with the hex-encoded currency to separate currencies and preserve id order.
    prefix = F.concat(F.hex("vs_currency"), F.lit(":"))
    components = connected_components(
        tile_components.select(F.concat(prefix, "id"), F.concat(prefix, "anchor"))
    )
    linked_series = (
        tile_components.groupBy(*SERIES_KEYS)
        .agg(F.sum("links").alias("link_count"))
        .withColumn("node", F.concat(prefix, "id"))
    )
    return with_component(linked_series, "node", components).select(
        *SERIES_KEYS,
        "link_count",
        F.substr("root", F.length(prefix) + 1).alias("group_id"),
        F.col("size").alias("group_size"),
    )


def comparable_series(silver: DataFrame, min_hours: int) -> DataFrame:
    """Collect `hours` and `returns` for series with at least `min_hours` returns, not all equal."""
    series = hourly_returns(silver).groupBy(*SERIES_KEYS).agg(*_series_array_aggs())
    has_variance = F.array_min("returns") < F.array_max("returns")
    return series.where(has_variance & (F.size("hours") >= min_hours))


def overlapping_tiles(series: DataFrame, min_hours: int, block_size: int) -> DataFrame:
    """Assign each series to a `block` and replicate it to that block's tiles (`row`, `column`).

    Blocks group series with similar time ranges. Block pairs that overlap by fewer than
    `min_hours` cannot contain an edge and are pruned.
    """
    first_hour = F.array_min("hours")
    last_hour = F.array_max("hours")
    # Bucket lengths by order of magnitude so that series within a bucket are sorted by start time.
    time_range_window = Window.partitionBy("vs_currency").orderBy(
        "length", "first", "id"
    )
    time_ranges = materialize(
        series.select(*SERIES_KEYS, first_hour.alias("first"), last_hour.alias("last"))
        .withColumn("length", F.floor(F.log2(F.col("last") - F.col("first") + 1)))
        .withColumn(
            "block", F.floor((F.row_number().over(time_range_window) - 1) / block_size)
        )
    )
    blocks = time_ranges.groupBy("vs_currency", "block").agg(
        F.min("first"), F.max("last")
    )
    block_pairs = (
        blocks.toDF("vs_currency", "block", "first", "last")
        .join(blocks.toDF("vs_currency", "partner", "start", "end"), "vs_currency")
        .where(F.least("last", "end") - F.greatest("first", "start") + 1 >= min_hours)
        .select("vs_currency", "block", "partner")
    )
    return (
        series.join(time_ranges.select(*SERIES_KEYS, "block"), SERIES_KEYS)
        .join(block_pairs, ["vs_currency", "block"])
        .withColumns(
            {
                "row": F.least("block", "partner"),
                "column": F.greatest("block", "partner"),
            }
        )
    )


def _series_array_aggs() -> list[Column]:
    """Build aggregates that collect a series' hour numbers and returns into aligned arrays."""
    entry = F.struct(period_number("hour_start", HOUR).alias("hour"), "log_return")
    entries = F.collect_list(F.when(F.col("log_return").isNotNull(), entry))
    return [entries["hour"].alias("hours"), entries["log_return"].alias("returns")]
