"""Tests for connected components, with batches small enough that components span several."""

import re
from random import Random

import pytest

from marketlake.operators.graph import connected_components
from marketlake.operators.identity import ticker_families
from marketlake.schemas import STRING, struct_of
from marketlake.session import sql_settings
from tests.support.rows import time_at, make_df, make_quote, make_silver_df, values

NODES = [f"{number:03}" for number in Random(1).sample(range(300), 300)]
GRAPHS = {
    "chain": list(zip(NODES, NODES[1:])),
    "star": [(max(NODES), node) for node in NODES],
    "sparse": [tuple(Random(seed).sample(NODES, 2)) for seed in range(170)],
}


def propagate_min_labels(edges):
    """Pair each non-root node with its smallest reachable node, using label propagation."""
    labels = {node: node for edge in edges for node in edge}
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return sorted((node, root) for node, root in labels.items() if node != root)


@pytest.mark.parametrize("shape", GRAPHS)
def test_components_match_label_propagation(spark, capsys, shape):
    edges_df = make_df(
        spark,
        struct_of(a=STRING, b=STRING),
        ({"a": a, "b": b} for a, b in GRAPHS[shape]),
    )
    with sql_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}):
        components_df = connected_components(edges_df)
    assert values(components_df) == propagate_min_labels(GRAPHS[shape])

    # A size estimate that compounds across iterations would stall query planning in later ones.
    components_df.explain("cost")
    assert re.search(r"sizeInBytes=[\d.]+ (Ki)?B", capsys.readouterr().out)


def test_ticker_case_folding_is_ascii_only(spark):
    tickers = [
        ("a", "X"),
        ("b", "x"),
        ("b", "y"),
        ("c", "Y"),
        ("d", "É"),
        ("e", "é"),
        ("f", ""),
    ]
    quotes_df = make_silver_df(
        spark, *(make_quote(coin, time_at(), symbol=ticker) for coin, ticker in tickers)
    )
    assert values(ticker_families(quotes_df)) == [
        ("a", "a", 3, 1),
        ("b", "a", 3, 2),
        ("c", "a", 3, 1),
        ("d", "d", 1, 1),
        ("e", "e", 1, 1),
    ]
