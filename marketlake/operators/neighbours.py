"""Approximate nearest-neighbour search for series with highly correlated hourly returns.

Each day of each series is hashed with random-hyperplane LSH (Charikar, 2002), so a gap or a bad
tick affects only that day. Each hash table is sorted by signature, and nearby series become
candidate pairs. This step shuffles only series numbers and signatures. The search distance is
calibrated by comparing a bounded sample against all series and choosing the smallest distance that
meets the target recall. Every candidate pair is then verified using its exact correlation.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.kernels import (
    correlation_matrices,
    daily_signatures,
    pair_correlations,
)
from marketlake.operators.correlation import BLOCK_SIZE, comparable_series
from marketlake.operators.ranking import top_per_group
from marketlake.operators.series import SERIES_KEYS
from marketlake.sources.scratch import materialize, materialize_with_metrics

_HASH_TABLE_KEYS = ["vs_currency", "day", "table"]


def similar_coins(
    silver: DataFrame,
    count: int = 5,
    min_correlation: float = 0.5,
    min_hours: int = 72,
    recall: float = 0.97,
    sample_size: int = 500,
) -> DataFrame:
    """Find each series' approximate top `count` neighbours, with their exact correlations.

    The search is calibrated to reach the target `recall` on a sample of `sample_size` series.
    """
    numbered_series = comparable_series(silver, min_hours).withColumn(
        "number", F.monotonically_increasing_id()
    )
    series, metrics = materialize_with_metrics(numbered_series, count=F.count("*"))
    # More hash tables reduce the candidates needed, which pays off as the series count grows.
    positions = materialize(
        _signature_positions(series, tables=int(metrics["count"] ** 0.5 / 4) + 2)
    )
    true_neighbours = _sampled_neighbours(
        series, sample_size, count, min_correlation, min_hours
    )
    pairs = candidate_pairs(
        positions, _calibrate_search_distance(positions, true_neighbours, recall)
    )
    verified_pairs = _verify_candidate_pairs(pairs, series, min_correlation, min_hours)
    order_by = [F.desc("correlation"), "other_id"]
    return top_per_group(verified_pairs, SERIES_KEYS, order_by, count, "place").drop(
        "place"
    )


def candidate_pairs(places: DataFrame, reach: int) -> DataFrame:
    """Return distinct pairs (`number` < `other`) within `reach` positions in any hash table."""
    lookahead_window = (
        Window.partitionBy(*_HASH_TABLE_KEYS).orderBy("place").rowsBetween(1, reach)
    )
    return (
        places.withColumn("others", F.collect_list("number").over(lookahead_window))
        .select("number", F.explode("others").alias("other"))
        .select(F.least("number", "other"), F.greatest("number", "other"))
        .toDF("number", "other")
        .distinct()
    )


def _signature_positions(series: DataFrame, tables: int) -> DataFrame:
    """Rank series by signature as `place`, breaking ties differently in each hash table."""

    def compute_signatures(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for offset in range(0, len(batch), BLOCK_SIZE):
                yield from daily_signatures(batch[offset : offset + BLOCK_SIZE], tables)

    schema = "vs_currency string, number long, day long, table long, signature long"
    table_window = Window.partitionBy(*_HASH_TABLE_KEYS).orderBy(
        "signature", F.xxhash64("number", *_HASH_TABLE_KEYS)
    )
    return series.mapInPandas(compute_signatures, schema).select(
        *_HASH_TABLE_KEYS, "number", F.row_number().over(table_window).alias("place")
    )


def _sampled_neighbours(
    series: DataFrame,
    sample_size: int,
    count: int,
    min_correlation: float,
    min_hours: int,
) -> DataFrame:
    """Return the exact neighbours of `sample_size` series as (`number`, `other`) pairs."""
    sample_pdf = (
        series.orderBy(F.xxhash64(*SERIES_KEYS))
        .limit(sample_size)
        .toArrow()
        .to_pandas()
    )
    broadcast_sample = series.sparkSession.sparkContext.broadcast(sample_pdf)

    def find_top_matches(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (currency, _), block in batch.groupby(
                ["vs_currency", batch.index // BLOCK_SIZE]
            ):
                sample = broadcast_sample.value[
                    broadcast_sample.value["vs_currency"] == currency
                ]
                if sample.empty:
                    continue
                overlap_hours, correlations = correlation_matrices(sample, block)
                sample_ids = sample["number"].to_numpy()
                block_ids = block["number"].to_numpy()
                correlations[
                    (overlap_hours < min_hours) | (sample_ids[:, None] == block_ids)
                ] = np.nan
                i, j = np.nonzero(correlations >= min_correlation)
                matches = pd.DataFrame(
                    {
                        "number": sample_ids[i],
                        "other": block_ids[j],
                        "score": correlations[i, j],
                    }
                )
                yield matches.sort_values("score").groupby("number").tail(count)

    scored_pairs = series.mapInPandas(
        find_top_matches, "number long, other long, score double"
    )
    neighbours = top_per_group(
        scored_pairs, ["number"], [F.desc("score")], count, "rank"
    )
    return neighbours.select("number", "other")


def _calibrate_search_distance(
    places: DataFrame, true_neighbours: DataFrame, recall: float
) -> int:
    """Estimate the search distance needed to reach the target `recall` on `true_neighbours`."""
    distances = (
        true_neighbours.join(places, "number")
        .join(
            places.toDF(*_HASH_TABLE_KEYS, "other", "other_place"),
            [*_HASH_TABLE_KEYS, "other"],
        )
        .groupBy("number", "other")
        .agg(F.min(F.abs(F.col("place") - F.col("other_place"))).alias("distance"))
    )
    return distances.agg(F.percentile_approx("distance", recall)).first()[0] or 1


def _verify_candidate_pairs(
    pairs: DataFrame, series: DataFrame, min_correlation: float, min_hours: int
) -> DataFrame:
    """Return pairs that meet both thresholds, in both directions, with their `correlation`.

    Pairs are grouped into tiles by the blocks of their two series. A series' returns are shuffled
    once to each tile in which it has a pair.
    """

    def verify_tile(tile_pairs: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
        members = members.sort_values("number")
        pair_indices = np.searchsorted(
            members["number"].to_numpy(), tile_pairs[["number", "other"]].to_numpy()
        )
        overlap_hours, correlations = pair_correlations(members, pair_indices)
        is_match = (overlap_hours >= min_hours) & (correlations >= min_correlation)
        left, right = (
            members.iloc[idx.ravel()]
            for idx in (pair_indices[is_match], pair_indices[is_match, ::-1])
        )
        return left[SERIES_KEYS].assign(
            other_id=right["id"].to_numpy(),
            correlation=correlations[is_match].repeat(2),
        )

    tile_key = F.xxhash64(
        *(F.floor(F.col(name) / BLOCK_SIZE) for name in ("number", "other"))
    )
    tiled_pairs = materialize(pairs.withColumn("tile", tile_key))
    tile_assignments = tiled_pairs.select(
        F.col("tile").alias("home"),
        F.explode(F.array("number", "other")).alias("number"),
    )
    members = tile_assignments.distinct().join(series, "number")
    schema = "id string, vs_currency string, other_id string, correlation double"
    return (
        tiled_pairs.groupBy("tile")
        .cogroup(members.groupBy("home"))
        .applyInPandas(verify_tile, schema)
    )
