"""Test sketch estimates against exact results, using groups large enough to force approximation."""

import math

import numpy as np
from pyspark.sql import functions as F

from marketlake.operators import sketches
from marketlake.plans.gold import approx_distinct_counts, approx_price_quantiles
from tests.support.compare import assert_same_rows, sql_result
from tests.support.rows import values


def assert_within_one_percent_in_rank(estimates, prices):
    sorted_prices, count = sorted(prices), len(prices)
    for quantile, estimate in zip((0.05, 0.5, 0.95), estimates, strict=True):
        min_rank = math.floor((quantile - 0.01) * count)
        max_rank = math.ceil((quantile + 0.01) * count)
        assert estimate in sorted_prices[max(min_rank, 1) - 1 : max_rank]


def test_quantiles_of_large_group_are_within_rank_tolerance(spark):
    price = (F.col("id") * 7919 % 100_003 + 1).cast("double").alias("current_price")
    keys = (F.lit("x").alias(name) for name in ("id", "vs_currency", "ingest_date"))
    [row] = sketches.price_quantiles(
        spark.range(0, 90_000, 1, 7).select(*keys, price)
    ).collect()
    assert row.price_count == 90_000
    assert_within_one_percent_in_rank(row[-3:], np.arange(90_000) * 7919 % 100_003 + 1)


def test_quantiles_use_valid_prices_per_group_on_edge_cases(spark, odd_dir):
    groups = sql_result("baselines/daily_prices", odd_dir).to_pylist()
    prices_by_key = {
        (row["id"], row["vs_currency"], row["ingest_date"]): row["prices"]
        for row in groups
    }
    result = values(approx_price_quantiles(spark, odd_dir))
    assert {row[:3]: row[3] for row in result} == {
        key: len(prices) for key, prices in prices_by_key.items()
    }
    for row in result:
        assert_within_one_percent_in_rank(row[-3:], prices_by_key[row[:3]])


def test_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark):
    # Day d has coin IDs 10,000 * d through 10,000 * d + 49,999. No polls are shared across days.
    day = F.floor(F.col("id") / 50_000).cast("int")
    coin_index = F.col("id") % 50_000
    quotes = spark.range(9 * 50_000).select(
        F.date_add(F.lit("2024-02-25").cast("date"), day)
        .cast("string")
        .alias("ingest_date"),
        (day * 10_000 + coin_index).cast("string").alias("id"),
        F.col("id").cast("string").alias("ingest_ts_utc"),
    )
    counts, counts_with_duplicates = (
        values(sketches.distinct_counts(sketches.daily_summaries(df)).drop("row_count"))
        for df in (quotes, quotes.union(quotes.coalesce(1)))
    )
    assert counts == counts_with_duplicates
    for day_index, (_, *estimates) in enumerate(counts):
        lookback_days = min(day_index, 6)
        expected = [
            50_000,
            50_000,
            50_000 + 10_000 * lookback_days,
            50_000 * (lookback_days + 1),
        ]
        np.testing.assert_allclose(estimates, expected, rtol=0.05)


def test_distinct_counts_are_exact_on_small_edge_case_dataset(spark, odd_dir):
    expected = sql_result("baselines/distinct_counts", odd_dir)
    assert_same_rows(approx_distinct_counts(spark, odd_dir), expected)
