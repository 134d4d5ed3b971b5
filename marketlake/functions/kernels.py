"""NumPy helpers that run inside tasks, on one tile or Arrow batch of bounded size."""

import sys
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# Pickle these functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ROUNDING_TOLERANCE = 1e-13


def correlation_matrices(
    left: pd.DataFrame, right: pd.DataFrame
) -> tuple[np.ndarray, np.ndarray]:
    """Return matrices of overlapping hour counts and correlations between two sets of series.

    Each series is a row with the arrays `hours` and `returns`. Each correlation uses only the
    overlapping hours, and is NaN if either series is constant over them.
    """
    hours = np.unique(np.concatenate([*left["hours"], *right["hours"]]))
    matrices = *_centred_matrix(left, hours), *_centred_matrix(right, hours)
    return _pearson(*matrices, lambda a, b: a @ b.T)


def pair_correlations(
    series: pd.DataFrame, pairs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Like `correlation_matrices`, but only for the given pairs of row indices."""
    values, mask = _centred_matrix(
        series, np.unique(np.concatenate([*series["hours"]]))
    )
    chunk_results = [
        _pearson(values[a], mask[a], values[b], mask[b], partial(np.einsum, "ij,ij->i"))
        for a, b in np.array_split(
            pairs.T, 1 + pairs.size * values.shape[1] // 2**20, axis=1
        )
    ]
    return tuple(np.concatenate(parts) for parts in zip(*chunk_results))


def daily_signatures(series: pd.DataFrame, num_tables: int) -> Iterator[pd.DataFrame]:
    """Yield a 32-bit random-hyperplane LSH signature of returns per series, UTC day and table."""
    hours = np.unique(np.concatenate([*series["hours"]]))
    values, mask = _centred_matrix(series, hours)
    for day in np.unique(hours // 24):
        columns = np.flatnonzero(hours // 24 == day)
        rows = np.flatnonzero(mask[:, columns].any(axis=1))
        # Seed by day so that every task uses the same hyperplanes.
        hyperplanes = np.random.default_rng(day % 2**32).standard_normal(
            (24, num_tables * 32)
        )
        sign_bits = values[np.ix_(rows, columns)] @ hyperplanes[hours[columns] % 24] > 0
        yield series[["vs_currency", "number"]].iloc[rows.repeat(num_tables)].assign(
            day=day,
            table=np.tile(np.arange(num_tables), len(rows)),
            signature=np.packbits(sign_bits).view(">u4").astype(np.int64),
        )


def local_connected_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted nodes of edges `src[i]`-`dst[i]` and each node's component minimum."""
    nodes, node_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    edges = node_indices.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[edges[0]] != root[edges[1]]).any():
        np.minimum.at(root, root[edges].max(axis=0), root[edges].min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    return nodes, nodes[root]


def _pearson(
    x: np.ndarray, mask_x: np.ndarray, y: np.ndarray, mask_y: np.ndarray, dot: Callable
) -> tuple[np.ndarray, np.ndarray]:
    n_overlap = dot(mask_x, mask_y)
    sum_x, sum_y = dot(x, mask_y), dot(mask_x, y)
    sum_sq_x = dot(x * x, mask_y)
    sum_sq_y = dot(mask_x, y * y)
    with np.errstate(divide="ignore", invalid="ignore"):
        sq_dev_x = sum_sq_x - sum_x * sum_x / n_overlap
        sq_dev_y = sum_sq_y - sum_y * sum_y / n_overlap
        corr = (dot(x, y) - sum_x * sum_y / n_overlap) / np.sqrt(sq_dev_x * sq_dev_y)
    is_defined = (sq_dev_x > _ROUNDING_TOLERANCE * sum_sq_x) & (
        sq_dev_y > _ROUNDING_TOLERANCE * sum_sq_y
    )
    return n_overlap.astype(np.int64), np.where(is_defined, corr.clip(-1, 1), np.nan)


def _centred_matrix(
    series: pd.DataFrame, hours: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build a matrix of median-centred returns (0 where missing) and a mask (1 where present)."""
    values = np.zeros((len(series), len(hours)))
    mask = np.zeros_like(values)
    for row, (series_hours, returns) in enumerate(
        zip(series["hours"], series["returns"])
    ):
        columns = np.searchsorted(hours, series_hours)
        values[row, columns] = returns - np.median(returns)
        mask[row, columns] = 1
    return values, mask
