"""Tests for operational queries using small synthetic inputs and hand-computed results."""

import datetime as dt

from marketlake.plans import gold, ingestion, maintenance, quality, serving
from tests.support.rows import (
    time_at,
    make_bronze_file,
    envelope,
    item,
    make_quote,
    make_response,
    make_watchlist,
)

DAY, NEXT_DAY = "2024-03-01", "2024-03-02"
NAN = float("nan")


def test_load_starts_if_any_file_arrived_at_or_before_run_time(worked):
    runs = [
        {"run_id": n, "run_at": time}
        for n, time in enumerate([time_at(0, 5, -1), time_at(0, 5), time_at(1)])
    ]
    files = [
        make_bronze_file(time_at(-1), content="", landed_at=time_at(0, 5)),
        make_bronze_file(time_at(), ingest_hour="0"),
    ]
    skipped = ("skipped", "raw_partition_missing")
    assert worked(
        ingestion.plan_hourly_loads, trigger_runs=runs, bronze_files=files
    ) == [
        (0, "2024-02-29", "23", *skipped, "raw/ingest_date=2024-02-29/ingest_hour=23/"),
        (1, "2024-02-29", "23", "started", None, None),
        (2, DAY, "00", *skipped, "raw/ingest_date=2024-03-01/ingest_hour=00/"),
    ]


def test_longer_load_delay_misses_fewer_files(worked):
    arrival_times = [time_at(0, 30), time_at(1, 5), time_at(1, 5, 1), time_at(5, 1)]
    files = [make_bronze_file(time_at(0), landed_at=time) for time in arrival_times]
    files += [
        make_bronze_file(time_at(1)),
        make_bronze_file(time_at(0), ingest_hour="xx", landed_at=time_at(9)),
    ]
    assert worked(ingestion.load_delay_tradeoff, bronze_files=files) == [
        (DAY, delay_minutes, 2, 1, 5, missed_count)
        for delay_minutes, missed_count in [(0, 3), (5, 2), (15, 1), (60, 1), (240, 1)]
    ]


def test_recent_quotes_rank_duplicates_separately_and_keep_latest_twelve(worked):
    rows = [make_quote("a", time_at(0, minute), minute) for minute in range(10)]
    rows += [make_quote("a", time_at(1), price) for price in (None, 5.0, 5.0)]
    rows += [
        make_quote("a", time_at(2), 7.0, ingest_ts_utc="junk"),
        make_quote("b", time_at(), ingest_ts_utc="", ingest_hour="24"),
    ]
    latest_quotes = [
        (time_at(2), 7.0),
        (time_at(1), 5.0),
        (time_at(1), 5.0),
        (time_at(1), None),
    ]
    latest_quotes += [
        (time_at(0, minute), minute) for minute in (9, 8, 7, 6, 5, 4, 3, 2)
    ]
    assert worked(gold.recent_quotes_per_coin, silver_quotes=rows) == [
        ("a", n, time, "usd", "a", price)
        for n, (time, price) in enumerate(latest_quotes, 1)
    ]


def test_end_of_day_snapshot_forward_fills_coins_without_new_quotes(worked):
    rows = [
        make_quote("a", time_at(1), 1.0),
        make_quote("a", time_at(24, micros=-1), None),
        make_quote("b", time_at(48), 2.0),
    ]
    assert worked(
        gold.end_of_day_snapshots,
        silver_quotes=[*rows, make_quote("b", time_at(48), 3.0)],
    ) == [
        (dt.date(2024, 3, 1), "a", time_at(24, micros=-1), "usd", "a", None, None),
        (dt.date(2024, 3, 3), "a", time_at(24, micros=-1), "usd", "a", None, None),
        (dt.date(2024, 3, 3), "b", time_at(48), "usd", "b", 3.0, None),
    ]


def test_rollup_weeks_start_on_monday_and_averages_are_row_weighted(worked):
    rows = [
        make_quote("a", time_at(-1), 1.0),
        make_quote("a", time_at(-1), 1.0),
        make_quote("a", time_at(48), 7.0, symbol="new"),
    ]
    rows += [
        make_quote("a", time_at(72), None),
        make_quote("a", time_at(), 99.0, vs_currency=None),
    ]
    columns = ["grain", "period_start", "avg_price", "max_price", "record_count"]
    assert worked(gold.period_rollup_by_currency, *columns, silver_quotes=rows) == [
        ("all", dt.date(2024, 2, 29), 3.0, 7.0, 4),
        ("day", dt.date(2024, 2, 29), 1.0, 1.0, 2),
        ("day", dt.date(2024, 3, 3), 7.0, 7.0, 1),
        ("day", dt.date(2024, 3, 4), None, None, 1),
        ("month", dt.date(2024, 2, 1), 1.0, 1.0, 2),
        ("month", dt.date(2024, 3, 1), 7.0, 7.0, 2),
        ("week", dt.date(2024, 2, 26), 3.0, 7.0, 3),
        ("week", dt.date(2024, 3, 4), None, None, 1),
    ]


def test_coin_overview_counts_empty_dates_but_not_null_dates(worked):
    rows = [
        make_quote("a", time_at(7), 2.0),
        make_quote("a", time_at(7), 3.0, ingest_hour="7"),
        make_quote("a", time_at(8), 1.0, ingest_hour="xx"),
        make_quote("a", time_at(9), 8.0, ingest_date=""),
        make_quote("a", time_at(10), 50.0, ingest_date=None),
        make_quote("b", time_at(), 4.0, symbol=None),
    ]
    assert worked(serving.sql_coin_overview, silver_quotes=rows) == [
        ("a", "a", 50.0, 5, 2, 2, 8.0, 1.0),
        ("b", None, 4.0, 1, 0, 0, None, None),
    ]


def test_reverting_to_previous_symbol_creates_new_version(worked):
    symbols = [(0, "x"), (1, "x"), (2, "x"), (2, "y"), (3, None), (4, "x")]
    rows = [make_quote("a", time_at(hour), symbol=symbol) for hour, symbol in symbols]
    assert worked(maintenance.coin_identity_history, silver_quotes=rows) == [
        ("a", 1, "x", "a", time_at(0), time_at(2)),
        ("a", 2, "y", "a", time_at(2), time_at(4)),
        ("a", 3, "x", "a", time_at(4), None),
    ]


def test_each_poll_has_one_outcome_and_only_successes_count_toward_coverage(worked):
    polls = [
        make_response(1, time_at(0), [None, {}]),
        make_response(2, time_at(0, 5, -1), [{}]),
        make_response(3, time_at(0, 5), [], http_status=299),
        make_response(4, time_at(0, 10), {"error": 1}),
        make_response(5, time_at(0, 15), body=None),
        make_response(6, time_at(0, 20), [{}], http_status=429),
        make_response(7, time_at(1), [{}], http_status=None),
    ]
    assert worked(quality.poll_health, api_responses=polls) == [
        (1, time_at(0), 6, 3, 2, 1, 0, 3, 2),
        (1, time_at(1), 1, 0, 0, 0, 1, 0, 0),
    ]


def test_only_non_empty_duplicate_files_are_reported_with_earliest_copy(worked):
    arrival_times = {"z": time_at(1), "b": time_at(1), "a": time_at(2)}
    files = [
        make_bronze_file(time_at(), [item("a")] * 2, object_key=k, landed_at=t)
        for k, t in arrival_times.items()
    ]
    files += [
        make_bronze_file(time_at(), []),
        make_bronze_file(time_at(), []),
        make_bronze_file(time_at(), [item("b")]),
    ]
    assert worked(quality.repeated_bronze_files, bronze_files=files) == [
        ("a", DAY, "00", time_at(2), 2, "b", 3),
        ("z", DAY, "00", time_at(1), 2, "b", 3),
    ]


def test_requested_ids_are_untrimmed_and_count_once_per_file(worked):
    responses = [
        ("a,a, b,", [item("a"), item("b")]),
        ("a", []),
        ("c", None),
        (None, []),
    ]
    files = [
        make_bronze_file(
            time_at(), content=envelope(time_at(), data, requested_ids=ids)
        )
        for ids, data in responses
    ]
    assert worked(quality.missing_requested_coins, bronze_files=files) == [
        (DAY, " b", 1, 1),
        (DAY, "a", 2, 1),
    ]


def test_reconciliation_assigns_first_matching_status_per_partition(worked):
    bronze_ids = {1: "", 2: "a", 3: "aab", 4: "aab", 5: "a"}
    silver_ids = {0: "a", 1: "a", 3: "aba", 4: "abb", 5: "bc"}
    files = [
        make_bronze_file(time_at(hour), list(map(item, ids)))
        for hour, ids in bronze_ids.items()
    ]
    rows = [
        make_quote(coin, time_at(hour))
        for hour, ids in silver_ids.items()
        for coin in ids
    ]
    assert worked(
        quality.layer_reconciliation, bronze_files=files, silver_quotes=rows
    ) == [
        (DAY, "00", 0, 0, 1, 0, 1, "no_bronze"),
        (DAY, "01", 1, 0, 1, 0, 1, "no_quotes"),
        (DAY, "02", 1, 1, 0, 1, 0, "not_loaded"),
        (DAY, "03", 1, 3, 3, 0, 0, "match"),
        (DAY, "04", 1, 3, 3, 0, 0, "differs"),
        (DAY, "05", 1, 1, 2, 1, 2, "differs"),
    ]


def test_event_time_audit_counts_parsed_fallback_and_missing_timestamps(worked):
    rows = [
        make_quote("a", time, ingest_hour="7")
        for time in (time_at(7), time_at(8, micros=-1), time_at(8))
    ]
    rows += [
        make_quote("a", time_at(), ingest_ts_utc=None, ingest_hour=hour)
        for hour in ("7", "24", None)
    ]
    assert worked(
        quality.event_time_audit,
        silver_quotes=[*rows, make_quote("a", time_at(), ingest_hour="24")],
    ) == [
        (DAY, None, 0, 0, 1, 0, None, None),
        (DAY, "24", 1, 0, 1, 0, time_at(), time_at()),
        (DAY, "7", 3, 1, 0, 1, time_at(7), time_at(8)),
    ]


def test_column_profile_treats_signed_zeros_as_equal_and_counts_code_points(worked):
    rows = [
        make_quote(coin, time_at(), price)
        for coin, price in [("", 0.0), ("é🙂", -0.0), ("a", NAN), ("a", NAN)]
    ]
    rows += [make_quote("a", time_at(), price) for price in (None, -2.0, float("inf"))]
    profile = {
        name: tuple(stats)
        for name, *stats in worked(quality.silver_column_profile, silver_quotes=rows)
    }
    assert profile["current_price"] == (7, 1, 4, -2.0, 0.0, None)
    assert profile["id"] == (7, 0, 3, None, None, 2)
    assert profile["market_cap"] == profile["endpoint"] == (7, 7, 0, None, None, None)


def test_frozen_price_run_requires_three_points_spanning_one_hour(worked):
    times_by_coin = {
        "a": (time_at(0), time_at(0), time_at(0, 1), time_at(1)),
        "b": (time_at(0), time_at(0, 1), time_at(1, micros=-1)),
        "c": (time_at(0), time_at(9)),
    }
    rows = [
        make_quote(coin, time, 2.0)
        for coin, times in times_by_coin.items()
        for time in times
    ]
    rows += [
        make_quote("a", time_at(0, 1), 1.0),
        make_quote("a", time_at(2), 3.0),
        make_quote("a", time_at(3), 2.0),
    ]
    assert worked(quality.frozen_price_runs, silver_quotes=rows) == [
        ("a", "usd", time_at(0), time_at(1), 2.0, 3)
    ]


def test_price_spike_requires_five_points_and_out_of_bounds_ratio(worked):
    prices = {
        "a": [9, 9, 30, 11, 11, 5],
        "edge": [10, 15, 10, 6, 10],
        "short": [1, 1, 9, 1],
    }
    rows = [
        make_quote(coin, time_at(n), price)
        for coin, series in prices.items()
        for n, price in enumerate(series)
    ]
    assert worked(quality.price_spikes, silver_quotes=rows) == [
        ("a", "usd", time_at(2), 30.0, 10.0, 3.0),
        ("a", "usd", time_at(5), 5.0, 10.0, 0.5),
    ]


def test_provider_change_check_uses_reference_price_within_15_minute_tolerance(worked):
    reported_changes = [
        (time_at(1, micros=-1), 0),
        (time_at(1), 23),
        (time_at(1, 15), 30),
        (time_at(1, 15, 1), 0),
        (time_at(1, 5), NAN),
    ]
    rows = [
        make_quote("a", time, 125.0, price_change_percentage_1h_in_currency=pct)
        for time, pct in reported_changes
    ]
    rows += [make_quote("a", time_at(), 100.0), make_quote("a", time_at(), 50.0)]
    assert worked(quality.provider_change_check, silver_quotes=rows) == [
        ("a", "usd", 1, 2, 1, 5.0)
    ]


def test_coin_is_stale_after_more_than_one_hour(worked):
    watchlists = [
        make_watchlist(1, "a,b,a"),
        make_watchlist(2, "a"),
        make_watchlist(3, "a", "eur"),
        make_watchlist(4, "a", None),
    ]
    rows = [
        make_quote("a", time_at(1), None),
        make_quote("b", time_at(1, micros=-1)),
        make_quote("untracked", time_at(2)),
    ]
    assert worked(
        quality.stale_tracked_coins, watchlists=watchlists, silver_quotes=rows
    ) == [
        ("a", "eur", 1, None, "never"),
        ("a", "usd", 2, time_at(1), "fresh"),
        ("b", "usd", 1, time_at(1, micros=-1), "stale"),
    ]


def test_each_trigger_run_reports_gold_state_after_its_load(worked):
    rows = [
        make_quote("a", time_at(6), 1.0),
        make_quote("a", time_at(7), 9.0),
        make_quote("b", time_at(-24), 5.0),
        make_quote("b", time_at(7), 6.0),
    ]
    rows += [make_quote("b", time_at(-48), 4.0, ingest_date=DAY, ingest_hour="xx")]
    files = [
        make_bronze_file(time_at(7), [item("a", 2)]),
        make_bronze_file(time_at(7, 5), [item("a", 6)], landed_at=time_at(8, 30)),
    ]
    times = [time_at(7, 5), time_at(8, 5), time_at(8, 30)]
    runs = [{"run_id": run_id, "run_at": time} for run_id, time in enumerate(times)]
    assert worked(
        serving.hourly_lake_cycle,
        silver_quotes=rows,
        bronze_files=files,
        trigger_runs=runs,
    ) == [
        (0, DAY, "a", "a", 1, 1.0, 2, 5.0, 9.0),
        (0, DAY, "b", "b", 0, None, 2, 5.0, 6.0),
        (1, DAY, "a", "a", 1, 2.0, 2, 1.5, 2.0),
        (1, DAY, "b", "b", 0, None, 1, 4.0, 5.0),
        (2, DAY, "a", "a", 2, 4.0, 3, 3.0, 6.0),
        (2, DAY, "b", "b", 0, None, 1, 4.0, 5.0),
    ]


def test_added_columns_are_typed_in_new_partitions_and_null_in_old_ones(worked):
    data = [
        item("a", circulating_supply="2.5", last_updated=7, verified=True),
        item("b", circulating_supply="many", verified="true"),
        item("c", circulating_supply=3, verified=False),
    ]
    tables = {
        "bronze_files": [make_bronze_file(time_at(h), data) for h in (0, 1)],
        "silver_quotes": [make_quote("old", time_at())],
    }
    columns = [
        "id",
        "ingest_hour",
        "current_price",
        "circulating_supply",
        "last_updated",
        "verified",
    ]
    assert worked(serving.silver_schema_evolution, *columns, **tables) == [
        ("a", "01", 1.0, 2.5, "7", True),
        ("b", "01", 1.0, None, None, None),
        ("c", "01", 1.0, 3.0, None, False),
        ("old", "00", 1.0, None, None, None),
    ]
