"""Tests for price series operators: boundary conditions and independence from slice width."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from marketlake.functions.time import HOUR, MINUTE
from marketlake.operators import feed_checks, identity, resampling, risk, trends
from marketlake.schemas import REPORTED_CHANGE_COLUMNS
from marketlake.sources.datasets import read_table
from tests.support.compare import assert_same_rows, sql_result
from tests.support.prices import quotes_with_returns
from tests.support.rows import time_at, make_quote, make_silver_df, values

SLICED = {
    "coin_identity_history": identity.identity_history,
    "frozen_price_runs": feed_checks.frozen_price_runs,
    "max_drawdown": risk.max_drawdown,
    "price_spikes": feed_checks.price_spikes,
    "provider_change_check": feed_checks.check_stated_changes,
    "rolling_24h_range": resampling.rolling_range,
    "time_weighted_price": resampling.time_weighted_prices,
}


@pytest.mark.parametrize(
    "width", [4 * MINUTE, timedelta(days=2)], ids=["narrow", "wide"]
)
@pytest.mark.parametrize("name", SLICED)
def test_results_are_independent_of_slice_width(spark, odd_dir, name, width):
    result = SLICED[name](
        read_table(spark, odd_dir, "silver_quotes"), slice_width=width
    )
    assert_same_rows(result, sql_result(name, odd_dir))


def test_quote_gap_must_strictly_exceed_threshold(spark):
    times = [time_at(0, 0), time_at(0, 15), time_at(0, 30, 1)]
    gaps = feed_checks.find_quote_gaps(
        make_silver_df(spark, *(make_quote("a", time) for time in times))
    )
    assert values(gaps, "gap_start", "gap_end", "missed_polls") == [
        (times[1], times[2], 2)
    ]


def test_stated_change_check_counts_duplicates_skips_nulls_and_includes_first_price(
    spark,
):
    def make_change_quote(change, time, price=150.0, **overrides):
        return (
            make_quote(
                "a",
                time,
                price,
                **dict.fromkeys(REPORTED_CHANGE_COLUMNS.values(), change)
            )
            | overrides
        )

    null_overrides = [{"id": None}, {"vs_currency": None}, {"current_price": None}]
    null_overrides += [{"ingest_ts_utc": None, "ingest_hour": None}]
    invalid_rows = [
        make_change_quote(0.0, time_at(hour, 1), **fields)
        for hour in (0, 1)
        for fields in null_overrides
    ]
    rows = [make_change_quote(0.0, time_at(0, 1), 100.0)] * 2 + [
        make_change_quote(None, time_at(0, 9))
    ]
    for hours in REPORTED_CHANGE_COLUMNS:
        rows += [
            make_change_quote(change, time_at(hours, 1))
            for change in (50.0, 50.0, 40.0, 40.0, 40.0, None)
        ]
        rows += [make_change_quote(0.0, time_at(hours, 1, micros=-1))]
    result = feed_checks.check_stated_changes(
        make_silver_df(spark, *rows, *invalid_rows)
    )
    assert values(result) == [
        ("a", "usd", hours, 5, 3, 10.0) for hours in REPORTED_CHANGE_COLUMNS
    ]
    assert feed_checks.check_stated_changes(
        make_silver_df(spark, *invalid_rows)
    ).isEmpty()


def test_rolling_range_lower_bound_is_exclusive(spark):
    rows = [
        make_quote("a", time_at(0), 9.0),
        make_quote("a", time_at(1, micros=-1), 1.0),
        make_quote("a", time_at(1), 2.0),
    ]
    ranges = resampling.rolling_range(make_silver_df(spark, *rows), span=HOUR)
    assert values(
        ranges, "quote_time", "rolling_high", "rolling_low", "point_count"
    ) == [
        (time_at(0), 9.0, 9.0, 1),
        (time_at(1, micros=-1), 9.0, 1.0, 2),
        (time_at(1), 2.0, 1.0, 2),
    ]


def test_time_weighted_price_caps_duration_at_one_hour_and_midnight(spark):
    rows = [
        make_quote("a", time_at(0), 1.0),
        make_quote("a", time_at(0), 2.0),
        make_quote("a", time_at(23, 30), 5.0),
    ]
    daily_prices = resampling.time_weighted_prices(make_silver_df(spark, *rows))
    assert values(daily_prices, "weighted_price", "covered_seconds") == [(3.0, 5400.0)]


def test_max_drawdown_breaks_ties_by_earliest_and_is_zero_for_rising_series(spark):
    rows = [
        make_quote("falls", time_at(hour), price)
        for hour, price in enumerate([4.0, 4.0, 2.0, 8.0, 4.0])
    ]
    rows += [make_quote("rises", time_at(hour), hour + 1.0) for hour in range(3)]
    drawdowns = risk.max_drawdown(make_silver_df(spark, *rows))
    assert values(drawdowns, "id", "drawdown", "peak_time", "trough_time") == [
        ("falls", 0.5, time_at(0), time_at(2)),
        ("rises", 0.0, time_at(0), time_at(0)),
    ]


def test_exponential_moving_averages_match_pandas_over_one_year(spark):
    returns = np.random.default_rng(3).normal(0, 0.2, 8784)
    trend = trends.exponential_trend(quotes_with_returns(spark, {"a": returns}))
    _, fast_ema, slow_ema = zip(
        *values(trend, "hour_start", "fast_average", "slow_average")
    )
    closes = pd.Series(np.exp(np.cumsum([0.0, *returns])))
    np.testing.assert_allclose(
        fast_ema, closes.ewm(span=12, adjust=False).mean(), rtol=1e-10
    )
    np.testing.assert_allclose(
        slow_ema, closes.ewm(span=26, adjust=False).mean(), rtol=1e-10
    )
