"""Tests for price and market queries using small synthetic inputs and hand-computed results."""

import datetime as dt

from marketlake.plans import markets, models, prices
from tests.support.rows import time_at, make_quote, make_watchlist

DAYS = [dt.date(2024, 3, 1) + dt.timedelta(days) for days in range(10)]
LN2 = 0.693147


def make_series(coin, closes, step=1, **fields):
    """Build one quote every `step` hours. A None in `closes` leaves a gap."""
    return [
        make_quote(coin, time_at(n * step), close, **fields)
        for n, close in enumerate(closes)
        if close
    ]


def make_listing(coin, market_cap, hour=0, currency="usd"):
    return {
        "listed_at": time_at(hour),
        "vs_currency": currency,
        "id": coin,
        "market_cap": market_cap,
    }


def test_candles_use_max_valid_price_per_timestamp(worked):
    ticks = [(0, 1), (0, 4), (10, 2), (20, 9), (30, -1), (59, 3), (60, 7)]
    rows = [
        make_quote("a", time_at(0, minute), price, ingest_hour="05")
        for minute, price in ticks
    ]
    assert worked(prices.hourly_candles, silver_quotes=rows) == [
        ("a", "usd", time_at(0), 4.0, 9.0, 2.0, 3.0, 4),
        ("a", "usd", time_at(1), 7.0, 7.0, 7.0, 7.0, 1),
    ]


def test_hourly_grid_forward_fills_close_until_series_ends(worked):
    rows = [
        *make_series("a", [1, None, None, 5]),
        make_quote("a", time_at(0, 30), 2.0),
        make_quote("a", time_at(9), None),
    ]
    assert worked(prices.hourly_grid_fill, silver_quotes=rows) == [
        ("a", "usd", time_at(hour), *rest)
        for hour, rest in enumerate([(2, 0), (2, 1), (2, 2), (5, 0)])
    ]


def test_missing_or_flat_day_resets_rising_streak(worked):
    rows = make_series("a", [2, 4, 6, 6, None, 12, 18, 38], step=24)
    columns = ["quote_date", "change_pct", "mean_7d", "days_in_window", "rising_days"]
    assert worked(prices.daily_trend, *columns, silver_quotes=rows) == [
        (DAYS[0], None, 2.0, 1, 0),
        (DAYS[1], 100.0, 3.0, 2, 1),
        (DAYS[2], 50.0, 4.0, 3, 2),
        (DAYS[3], 0.0, 4.5, 4, 0),
        (DAYS[5], None, 6.0, 5, 0),
        (DAYS[6], 50.0, 8.0, 6, 1),
        (DAYS[7], 111.111111, 14.0, 6, 2),
    ]


def test_volume_surge_requires_three_days_of_data_in_prior_week(worked):
    volumes = {
        "a": [(0, 999), (1, 10), (2, 10), (2, 30), (7, 30), (8, 40), (8, 80), (8, -5)],
        "edge": [(0, 10), (1, 10), (2, 10), (3, 25)],
        "young": [(0, 10), (1, 10), (2, 99)],
    }
    rows = [
        make_quote(c, time_at(24 * day), total_volume=v)
        for c, series in volumes.items()
        for day, v in series
    ]
    assert worked(prices.volume_surges, silver_quotes=rows) == [
        ("a", "usd", "2024-03-09", 60, 20, 3, 3)
    ]


def test_volatility_groups_returns_by_end_date_and_skips_gaps(worked):
    rows = make_series("a", [*[None] * 23, 1, 2, 1, None, 50])
    assert worked(prices.realized_volatility, silver_quotes=rows) == [
        ("a", "usd", DAYS[1], 2, 0.980258, -LN2, LN2)
    ]


def test_momentum_holds_position_after_strict_rise_and_looks_back_across_gaps(worked):
    rows = make_series("a", [1, 2, 6, 6, 3, *[None] * 19, 4, 2]) + make_series(
        "single", [1]
    )
    assert worked(prices.momentum_backtest, silver_quotes=rows) == [
        ("a", "usd", 1, 6, 3, 2, 1.5, 2.0),
        ("a", "usd", 24, 6, 1, 1, 0.5, 2.0),
        ("a", "usd", 168, 6, 0, 0, 1.0, 2.0),
    ]


def test_supply_changes_use_daily_medians(worked):
    sweeps = [
        (0, 1, 90),
        (0, 1, 110),
        (1, 2, 200),
        (1, 2, 200),
        (1, 2, 9999),
        (3, 2, 300),
    ]
    sweeps += [(4, 0.25, 300), (5, 0.25, 150), (6, 0.25, 157.5), (7, 0.25, 0)]
    rows = [
        make_quote("a", time_at(24 * day), price, market_cap=cap)
        for day, price, cap in sweeps
    ]
    assert worked(prices.supply_changes, market_sweeps=rows) == [
        ("a", "usd", DAYS[3], DAYS[1], 150.0, 1.5, 1.0, "issuance"),
        ("a", "usd", DAYS[4], DAYS[3], 1200.0, 8.0, 0.125, "redenomination"),
        ("a", "usd", DAYS[5], DAYS[4], 600.0, 0.5, 1.0, "burn"),
    ]


def test_overlapping_watchlists_do_not_duplicate_listings(worked):
    watchlists = [
        make_watchlist(1, "a,a, b,"),
        make_watchlist(2, "a,c"),
        make_watchlist(3, "b", None),
        make_watchlist(4, None),
    ]
    rows = [
        *(make_listing(coin, 1.0) for coin in ("a", "a", "A", "b", "c", "", None)),
        make_listing("c", 1.0, 0, "eur"),
    ]
    columns = ["id", "vs_currency", "watchlist_count"]
    assert worked(
        markets.select_watchlist, *columns, watchlists=watchlists, market_listings=rows
    ) == [
        ("a", "usd", 2),
        ("a", "usd", 2),
        ("c", "usd", 1),
    ]


def test_watchlist_performance_is_equal_weighted_and_breaks_ties_by_lowest_id(worked):
    closes = {"a": [1, 2], "b": [5, 10], "c": [4, 2], "new": [None, 9]}
    rows = [
        row
        for coin, series in closes.items()
        for row in make_series(coin, series, step=24)
    ]
    watchlists = [make_watchlist(1, "c,b,b,a,new"), make_watchlist(2, "a", "eur")]
    assert worked(
        markets.watchlist_performance, watchlists=watchlists, silver_quotes=rows
    ) == [(1, DAYS[1], 3, 1.5, "a", "c")]


def test_top_page_changes_report_entries_exits_and_rank_changes(worked):
    rows = [
        make_listing(f"big{n:03}", 99.0, hour) for n in range(247) for hour in (0, 1)
    ]
    rows += [
        make_listing(coin, cap, 0) for coin, cap in zip("abcd", (4.0, 3.0, 2.0, 2.0))
    ]
    rows += [
        make_listing(coin, cap, 1)
        for coin, cap in zip("abbcd", (3.0, 1.0, 4.0, None, 2.0))
    ]
    changes = worked(markets.top_page_changes, market_listings=rows)
    assert {row[-1] for row in changes[:250]} == {"entered"}
    assert changes[250:] == [
        (time_at(1), "usd", "a", 249, 248, "down"),
        (time_at(1), "usd", "b", 248, 249, "up"),
        (time_at(1), "usd", "c", None, 250, "left"),
        (time_at(1), "usd", "d", 250, None, "entered"),
    ]


def test_dominance_deduplicates_coins_keeping_max_market_cap(worked):
    rows = [
        make_listing("b", 25.0),
        make_listing("a", 25.0),
        make_listing("a", 7.0),
        make_listing(None, 90.0),
        make_listing("z", 0.0),
    ]
    rows += [make_listing(f"small{n}", 5.0) for n in range(10)]
    assert worked(markets.market_dominance, market_listings=rows) == [
        (time_at(), "usd", 12, 100.0, "a", 0.25, 0.9, 0.15)
    ]


def test_top_movers_keep_ten_per_direction_and_exclude_unchanged_coins(worked):
    closes = {
        **dict.fromkeys("abcdefghijk", 8),
        "z": 12,
        "level": 4,
        "low": 1,
        "lower": 2,
    }
    rows = [
        row
        for coin, close in closes.items()
        for row in make_series(coin, [4, close], step=24)
    ]
    assert worked(
        markets.daily_top_movers,
        "direction",
        "place",
        "id",
        "change_pct",
        silver_quotes=rows,
    ) == [
        ("gainer", 1, "z", 200.0),
        *(("gainer", rank, coin, 100.0) for rank, coin in enumerate("abcdefghi", 2)),
        ("loser", 1, "low", -75.0),
        ("loser", 2, "lower", -50.0),
    ]


def test_index_weights_by_previous_hour_cap_and_compounds_across_gaps(worked):
    rows = [
        *make_series("a", [1, 4, None, 4, 2], market_cap=3.0),
        *make_series("no cap", [1, 9]),
    ]
    rows += [
        make_quote("b", time_at(0), 4.0, market_cap=1.0),
        make_quote("b", time_at(1), 1.0, market_cap=500.0),
    ]
    assert worked(markets.cap_weighted_index, silver_quotes=rows) == [
        ("usd", time_at(1), 2, 1, 1, LN2, 200.0),
        ("usd", time_at(4), 1, 0, 1, -LN2, 100.0),
    ]


def test_beta_requires_24_returns_and_constant_price_has_null_correlation(worked):
    closes = {"a": [1, 16], "b": [2, 1], "flat": [1, 1]}
    rows = [
        row
        for coin, series in closes.items()
        for row in make_series(coin, (series * 13)[:25], market_cap=1.0)
    ]
    rows += make_series("short", [1, 2] * 12, market_cap=1.0, vs_currency="eur")
    assert worked(markets.market_beta, silver_quotes=rows) == [
        ("a", "usd", 24, 4.0, 1.0),
        ("b", "usd", 24, -1.0, -1.0),
        ("flat", "usd", 24, 0.0, None),
    ]
    rows += make_series("no cap", [1, 2] * 13) + make_series(
        "late", [None, *[1, 2] * 13], market_cap=1.0
    )
    assert worked(markets.top_coin_correlations, silver_quotes=rows) == [
        ("usd", "a", "b", 24, -1.0),
        ("usd", "a", "flat", 24, None),
        ("usd", "b", "flat", 24, None),
    ]


def test_exchange_rate_is_median_over_coins_with_closes_in_both_currencies(worked):
    rows = [make_quote(coin, time_at(), 2.0) for coin in "abcd"] + [
        make_quote("a", time_at(), 2.0, vs_currency="USD")
    ]
    rows += [
        make_quote(coin, time_at(0, 59), price, vs_currency="eur")
        for coin, price in zip("abcde", (2, 4, 6, 80, 9))
    ]
    assert worked(markets.implied_exchange_rates, silver_quotes=rows) == [
        ("USD", time_at(), 1, 1.0, 1.0, 1.0),
        ("eur", time_at(), 4, 2.5, 1.0, 40.0),
    ]


def test_usd_aggregates_count_every_quote(worked):
    rows = [
        make_quote("a", time_at(1), 1.0),
        make_quote("a", time_at(2), None),
        make_quote("a", time_at(2), -5.0),
    ]
    jpy_quotes = [("a", 1, 100), ("b", 0, 700), ("b", 5, 300), ("c", 0, 100)]
    rows += [
        make_quote(coin, time_at(hour), price, vs_currency="jpy")
        for coin, hour, price in jpy_quotes
    ]
    rows += [make_quote("d", time_at(), 4.0, ingest_ts_utc=None, ingest_hour=None)]
    columns = [
        "id",
        "quote_date",
        "avg_price",
        "record_count",
        "converted_count",
        "unconverted_count",
    ]
    assert worked(markets.daily_aggregates_in_usd, *columns, silver_quotes=rows) == [
        ("a", DAYS[0], -1.0, 4, 1, 0),
        ("b", DAYS[0], 3.0, 2, 1, 1),
        ("c", DAYS[0], None, 1, 0, 1),
        ("d", None, 4.0, 1, 0, 0),
    ]


def test_forecast_predicts_reversal_for_alternating_prices(worked):
    rows = (
        make_series("a", [1, 2] * 25)
        + make_series("short", ([1, 2] * 25)[:49])
        + make_series("flat", [3] * 60)
    )
    assert worked(models.next_hour_price_forecast, silver_quotes=rows) == [
        ("a", "usd", 48, 0.0, -1.0, time_at(50), 1.0)
    ]
