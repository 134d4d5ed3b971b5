"""Test correlations against pandas, with blocks small enough to exercise tiling and hashing."""

import numpy as np
import pandas as pd
import pytest

from marketlake.operators import correlation, neighbours
from marketlake.plans.markets import approx_similar_coins
from marketlake.sources.datasets import read_table
from tests.support.compare import assert_same_rows, sql_result
from tests.support.prices import quotes_with_returns, sector_returns
from tests.support.rows import time_at, make_quote, make_silver_df, values


def test_comovement_groups_are_independent_of_block_size(spark, odd_dir):
    quotes_df = read_table(spark, odd_dir, "silver_quotes")
    groups_df = correlation.comovement_groups(quotes_df, block_size=2)
    assert_same_rows(groups_df, sql_result("comovement_groups", odd_dir))


def test_counts_all_members_and_links_in_large_groups_of_identical_series(spark):
    returns = sector_returns(sectors=2, size=40, hours=80, noise=0.0) | {
        "flat": np.zeros(80)
    }
    groups_df = correlation.comovement_groups(
        quotes_with_returns(spark, returns), block_size=16
    )
    actual = values(groups_df, "group_id", "group_size", "link_count")
    assert actual == [("00-00", 40, 39)] * 40 + [("01-00", 40, 39)] * 40


def test_series_with_disjoint_time_ranges_share_no_tile(spark):
    [returns] = sector_returns(sectors=1, size=1, hours=80, noise=0.0).values()
    rows = [
        make_quote(f"{coin_index}-{period}", time_at(100 * period + hour), price)
        for period in range(3)
        for coin_index in range(4)
        for hour, price in enumerate(np.exp(returns))
    ]
    series_df = correlation.comparable_series(make_silver_df(spark, *rows), 72)
    tiles_df = correlation.overlapping_tiles(series_df, 72, block_size=4)
    assert set(values(tiles_df, "row", "column")) == {(0, 0), (1, 1), (2, 2)}


@pytest.mark.parametrize("data", ["odd_dir", "sample_dir"])
def test_hashing_reaches_90_percent_recall_on_small_datasets(spark, request, data):
    data_dir = request.getfixturevalue(data)
    expected = sql_result("baselines/true_neighbours", data_dir)
    actual = approx_similar_coins(spark, data_dir).toArrow()
    join_keys = ["id", "vs_currency", "other_id"]
    true_positives = expected.join(actual, join_keys, join_type="left semi")
    assert len(true_positives) >= 0.9 * len(expected)
    assert_same_rows(
        actual.join(expected, join_keys, join_type="left semi"), true_positives
    )


@pytest.mark.parametrize(
    ("hours", "gaps"), [(120, 1), (480, 60)], ids=["dense", "half missing"]
)
def test_hashing_prunes_candidates_and_reaches_90_percent_recall(
    spark, monkeypatch, hours, gaps
):
    returns = sector_returns(sectors=50, size=6, hours=hours, noise=0.9)
    rng = np.random.default_rng(1)
    for coin_returns in returns.values():
        coin_returns[np.add.outer(rng.integers(hours - 4, size=gaps), np.arange(4))] = (
            np.nan
        )
    # The first hour after a gap has a closing price but no return.
    returns_pdf = pd.DataFrame(returns)
    exact_corr = returns_pdf.where(returns_pdf.shift(fill_value=0).notna()).corr(
        min_periods=72
    )
    true_pairs = {
        (coin, other_coin)
        for coin in exact_corr
        for other_coin, score in exact_corr[coin].drop(coin).nlargest(5).items()
        if score >= 0.5
    }

    candidate_counts = []
    original_candidate_pairs = neighbours.candidate_pairs

    def spy_candidate_pairs(*args):
        candidate_counts.append(original_candidate_pairs(*args).count())
        return original_candidate_pairs(*args)

    monkeypatch.setattr(neighbours, "candidate_pairs", spy_candidate_pairs)
    similar_df = neighbours.similar_coins(quotes_with_returns(spark, returns))
    actual = {
        (a, b): score
        for a, b, score in values(similar_df, "id", "other_id", "correlation")
    }

    assert candidate_counts[0] < 0.8 * len(returns) ** 2 / 2
    assert len(true_pairs & set(actual)) >= 0.9 * len(true_pairs) > 500
    assert all(
        score == pytest.approx(exact_corr[a][b], abs=1e-9)
        for (a, b), score in actual.items()
    )
