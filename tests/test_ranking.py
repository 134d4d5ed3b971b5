"""Tests for pagination, medians and watchlists against plain Python reference results."""

import statistics
from random import Random

import pytest

from marketlake.operators.listings import page_by_market_cap
from marketlake.operators.ranking import exact_median
from marketlake.operators.watchlists import plan_requests, select_coins
from marketlake.schemas import (
    DOUBLE,
    LISTING_SCHEMA,
    STRING,
    WATCHLIST_SCHEMA,
    struct_of,
)
from tests.support.rows import time_at, make_df, make_quote, make_silver_df, values


@pytest.mark.parametrize("page", [2, 9], ids=["cut by Spark", "cut per task"])
def test_pagination_preserves_global_rank(spark, page):
    listing = {"listed_at": time_at(), "vs_currency": "usd"}
    rows = [
        {**listing, "id": f"coin{n}", "market_cap": float(n % 700)} for n in range(6000)
    ]
    ranked = sorted(rows, key=lambda row: (-row["market_cap"], row["id"]))
    expected = list(enumerate((row["id"] for row in ranked), 1))[
        250 * (page - 1) : 250 * page
    ]
    result = page_by_market_cap(
        make_df(spark, LISTING_SCHEMA, rows).repartition(2), page=page
    )
    assert values(result, "place", "id") == expected


def test_pagination_rejects_page_zero(spark):
    with pytest.raises(ValueError, match="at least 1"):
        page_by_market_cap(make_df(spark, LISTING_SCHEMA, []), page=0)


def test_median_is_exact_for_groups_larger_than_sketch(spark):
    rng = Random(5)
    groups = {
        "even": [rng.lognormvariate(0, 3) for _ in range(60_000)],
        "odd": [rng.random() for _ in range(30_001)],
        "two values": [1.0, 2.0] * 5000,
        "single": [7.0],
    }
    rows = (
        {"key": key, "value": value} for key, group in groups.items() for value in group
    )
    df = make_df(spark, struct_of(key=STRING, value=DOUBLE), rows)
    assert values(exact_median(df, ["key"], "value")) == sorted(
        (key, statistics.median(group), min(group), max(group), len(group))
        for key, group in groups.items()
    )


def test_plan_requests_deduplicates_and_batches_tracked_coins(spark):
    coin_ids = [f"coin{i}" for i in range(1030)]
    watchlists = [
        {"vs_currency": "usd", "requested_ids": ",".join(ids)}
        for ids in (coin_ids, coin_ids[:9])
    ]
    plan = plan_requests(make_df(spark, WATCHLIST_SCHEMA, watchlists))
    request_numbers, coin_counts, requested_ids = zip(
        *values(plan, "request_number", "coin_count", "requested_ids")
    )
    assert (request_numbers, coin_counts) == ((1, 2, 3, 4, 5), (250, 250, 250, 250, 30))
    assert sorted(",".join(requested_ids).split(",")) == sorted(coin_ids)


def test_select_coins_matches_id_and_currency_exactly(spark):
    rows = [make_quote(coin, time_at()) for coin in ("a", "A", "b")] + [
        make_quote("a", time_at(), vs_currency="USD")
    ]
    selected = select_coins(make_silver_df(spark, *rows), ["a", "c"], "usd")
    assert values(selected, "id", "vs_currency") == [("a", "usd")]
