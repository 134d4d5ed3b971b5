"""Tests for Gold tables: hand-computed results, full refreshes, updates and interrupted merges."""

from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marketlake.jobs import gold
from marketlake.jobs.serving import ROWS_PER_DATE, register_lake
from marketlake.jobs.silver import backfill, load_files
from marketlake.jobs.whole_lake import build_baseline_for_runs, replay_runs, run_hour
from marketlake.operators.aggregates import daily_aggregates, hourly_aggregates
from marketlake.operators.gold_checks import preview_load
from marketlake.operators.snapshots import latest_snapshot
from marketlake.plans.serving import hourly_lake_cycle
from marketlake.plans.workspace import unique_database_name
from marketlake.schemas import (
    DOUBLE,
    TRIGGER_RUN_SCHEMA,
    MissingColumnsError,
    struct_of,
)
from marketlake.sources import files as file_system
from marketlake.sources.catalog import run_sql
from marketlake.sources.gold import (
    daily_table,
    hourly_table,
    read_snapshot,
    snapshot_table,
)
from marketlake.sources.silver import read_silver, silver_table
from marketlake.sources.versioned import VersionedTable
from tests.support.compare import assert_gold_matches_silver
from tests.support.faults import SimulatedCrash, fail_on_call
from tests.support.rows import (
    time_at,
    make_bronze_file,
    make_bronze_df,
    changed_folders,
    data_files,
    make_df,
    item,
    write_bronze_files,
    make_quote,
    make_silver_df,
    values,
)

DAY, NEXT_DAY = "2024-03-01", "2024-03-02"


def read_snapshot_prices(spark, lake):
    return values(read_snapshot(spark, lake.gold), "id", "current_price")


def test_gold_tables_match_hand_computed_results(spark, lake):
    def make_market_item(coin, price, cap, volume, **fields):
        return item(coin, price, market_cap=cap, total_volume=volume, **fields)

    write_bronze_files(
        lake.bronze,
        make_bronze_file(
            time_at(7, 0, 1),
            [
                make_market_item("alpha", 10.0, 1000, 100),
                make_market_item("beta", 2.0, 200, 20),
            ],
        ),
        make_bronze_file(
            time_at(7, 5),
            [
                make_market_item("alpha", 14, 1400, 300),
                make_market_item("beta", None, 220, 40),
                {},
            ],
        ),
        make_bronze_file(time_at(7, 10), []),
        make_bronze_file(
            time_at(8),
            [
                make_market_item("alpha", 18, 1800, 200),
                make_market_item("gamma", 5, 50, 5, symbol=None),
            ],
        ),
        make_bronze_file(time_at(24), [make_market_item("beta", 3, 300, 30)]),
    )
    backfill(spark, lake.bronze, lake.silver)
    gold.refresh_gold(spark, lake.silver, lake.gold)

    assert values(hourly_table(lake.gold).read(spark)) == [
        ("alpha", "alp", DAY, 7, 12.0, 14.0, 10.0, 200.0, 1200.0, 2),
        ("alpha", "alp", DAY, 8, 18.0, 18.0, 18.0, 200.0, 1800.0, 1),
        ("beta", "bet", DAY, 7, 2.0, 2.0, 2.0, 30.0, 210.0, 2),
        ("beta", "bet", NEXT_DAY, 0, 3.0, 3.0, 3.0, 30.0, 300.0, 1),
    ]
    # Averaging the hourly averages would incorrectly give 15 for alpha.
    assert values(daily_table(lake.gold).read(spark)) == [
        ("alpha", "alp", DAY, 14.0, 18.0, 10.0, 200.0, 1400.0, 3),
        ("beta", "bet", DAY, 2.0, 2.0, 2.0, 30.0, 210.0, 2),
        ("beta", "bet", NEXT_DAY, 3.0, 3.0, 3.0, 30.0, 300.0, 1),
    ]
    [snapshot_file] = data_files(snapshot_table(lake.gold).path)
    snapshot = pq.read_table(Path(snapshot_table(lake.gold).path, snapshot_file))
    assert snapshot.select(["id", "ingest_hour", "current_price"]).to_pydict() == {
        "id": ["alpha", "beta", "gamma"],
        "ingest_hour": ["08", "00", "08"],
        "current_price": [18.0, 3.0, 5.0],
    }


def test_aggregates_combine_currencies_unless_grouped_by_currency(spark):
    quotes_df = make_silver_df(
        spark,
        make_quote("a", time_at(), 1.0),
        make_quote("a", time_at(), 3.0, vs_currency="eur"),
    )
    assert values(hourly_aggregates(quotes_df), "avg_price") == [2.0]
    by_currency_df = daily_aggregates(quotes_df, extra_keys=["vs_currency"])
    assert values(by_currency_df, "vs_currency", "avg_price") == [
        ("eur", 3.0),
        ("usd", 1.0),
    ]


def test_snapshot_preserves_nulls_and_breaks_ties_by_greatest_row(spark):
    rows = [make_quote("tie", time_at(), price) for price in (1.0, 2.0, None)]
    rows += [make_quote("gap", time_at(0), 5.0), make_quote("gap", time_at(1), None)]
    for ordered_rows in (rows, rows[::-1]):
        snapshot_df = latest_snapshot(make_silver_df(spark, *ordered_rows))
        assert values(snapshot_df, "id", "current_price") == [
            ("gap", None),
            ("tie", 2.0),
        ]


def test_refresh_reports_all_missing_columns_and_writes_nothing(spark, lake):
    dropped_columns = ["ingest_ts_utc", "symbol", "ingest_hour", "market_cap"]
    make_silver_df(spark, make_quote("a", time_at())).drop(
        *dropped_columns
    ).write.parquet(lake.silver)
    for job, missing_columns in [
        (gold.refresh_snapshot, ["ingest_ts_utc"]),
        (gold.refresh_hourly, ["symbol", "ingest_hour", "market_cap"]),
        (gold.refresh_daily, ["symbol", "market_cap"]),
        (gold.refresh_gold, dropped_columns),
    ]:
        with pytest.raises(
            MissingColumnsError, match=f": {', '.join(missing_columns)}$"
        ):
            job(spark, lake.silver, lake.gold)
    assert not Path(lake.gold).exists()


def test_snapshot_refresh_does_not_require_hour_column(spark, lake):
    quotes_df = make_silver_df(
        spark,
        make_quote("a", time_at()),
        make_quote("b", time_at(), ingest_ts_utc="junk"),
    )
    quotes_df.drop("ingest_hour").write.partitionBy("ingest_date").parquet(lake.silver)
    gold.refresh_snapshot(spark, lake.silver, lake.gold)
    assert read_snapshot_prices(spark, lake) == [("a", 1.0)]


def test_full_refresh_removes_rows_deleted_from_silver(spark, lake):
    session = spark.newSession()
    session.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    for row in (make_quote("old", time_at(0)), make_quote("new", time_at(24))):
        silver_table(lake.silver).replace(make_silver_df(session, row))
        gold.refresh_gold(session, lake.silver, lake.gold)
    assert not any(DAY in path for path in data_files(lake.gold))
    assert read_snapshot_prices(spark, lake) == [("new", 1.0)]


def test_updates_rewrite_only_changed_partitions_and_are_idempotent(spark, lake):
    existing_rows = [
        make_quote("replaced", time_at(7)),
        make_quote("unpadded", time_at(7), ingest_hour="7"),
        make_quote("emptied", time_at(8)),
        make_quote("kept", time_at(9)),
        make_quote("bad hour", time_at(9), ingest_hour="xx"),
        make_quote("other day", time_at(24)),
    ]
    silver_table(lake.silver).append(make_silver_df(spark, *existing_rows))
    gold.refresh_gold(spark, lake.silver, lake.gold)
    files_before = data_files(lake.gold)

    files = [
        make_bronze_file(time_at(7), [item("new")]),
        make_bronze_file(time_at(8), [item("x", symbol=None)]),
    ]
    preview = values(
        preview_load(read_silver(spark, lake.silver), make_bronze_df(spark, *files))
    )
    changed_partitions = load_files(make_bronze_df(spark, *files), lake.silver)
    audit = values(gold.audit_hourly(spark, lake.silver, lake.gold))
    metrics = (1.0, 1.0, 1.0, None, None, 1)
    null_metrics = (None,) * 6
    assert preview == audit
    assert preview == [
        ("emptied", "emp", DAY, 8, "removed", *metrics, *null_metrics),
        ("new", "new", DAY, 7, "added", *null_metrics, *metrics),
        ("replaced", "rep", DAY, 7, "removed", *metrics, *null_metrics),
    ]

    silver_df = read_silver(spark, lake.silver)
    for _ in range(2):
        gold.update_hourly(spark, lake.silver, lake.gold, changed_partitions)
        gold.update_daily(spark, lake.silver, lake.gold, changed_partitions)
        assert values(hourly_table(lake.gold).read(spark)) == values(
            hourly_aggregates(silver_df)
        )
        assert values(daily_table(lake.gold).read(spark)) == values(
            daily_aggregates(silver_df)
        )
    assert changed_folders(lake.gold, files_before) == [
        f"daily_aggregates/ingest_date={DAY}",
        f"hourly_aggregates/ingest_date={DAY}/ingest_hour=7",
        f"hourly_aggregates/ingest_date={DAY}/ingest_hour=8",
    ]
    assert gold.audit_hourly(spark, lake.silver, lake.gold).isEmpty()


def test_hourly_runs_match_full_refresh(spark, lake):
    write_bronze_files(
        lake.bronze,
        make_bronze_file(time_at(0), [item("a", 1), item("b")]),
        make_bronze_file(time_at(1), []),
    )
    statuses = [
        run_hour(spark, lake.root, time_at(hour, 5)).status for hour in (0, 1, 2)
    ]
    assert statuses == ["skipped", "loaded", "loaded"]
    write_bronze_files(lake.bronze, make_bronze_file(time_at(0, 55), [item("a", 3)]))
    run_hour(spark, lake.root, time_at(1, 30))
    assert read_snapshot_prices(spark, lake) == [("a", 3.0), ("b", 1.0)]
    assert_gold_matches_silver(spark, lake)


def test_sql_tables_reflect_each_run_and_schema_evolution(spark, lake):
    def query_rows(statement=ROWS_PER_DATE):
        return values(run_sql(spark, database, statement))

    existing_rows = [
        make_quote("a", time_at(-24)),
        make_quote("a", time_at(0), 5.0),
        make_quote("gone", time_at(0)),
    ]
    silver_table(lake.silver).append(make_silver_df(spark, *existing_rows))
    gold.refresh_gold(spark, lake.silver, lake.gold)
    register_lake(spark, lake, database := unique_database_name())
    assert query_rows() == [("2024-02-29", 1, 1, 1, 0), (DAY, 2, 2, 2, 2)]
    previous_day_files = {
        path for path in data_files(lake.root) if "2024-02-29" in path
    }

    write_bronze_files(
        lake.bronze,
        *(make_bronze_file(time_at(h), [item("b", max_supply=h)]) for h in (0, 1)),
    )
    run_hour(spark, lake.root, time_at(1, 5))
    assert query_rows() == [("2024-02-29", 1, 1, 1, 1), (DAY, 1, 1, 1, 1)]
    run_hour(spark, lake.root, time_at(2, 5), struct_of(max_supply=DOUBLE))
    for _ in range(2):
        assert query_rows() == [("2024-02-29", 1, 1, 1, 1), (DAY, 2, 2, 1, 1)]
        assert query_rows("SELECT id, max_supply FROM silver") == [
            ("a", None),
            ("b", None),
            ("b", 1.0),
        ]
        register_lake(spark, lake, database)
    assert previous_day_files < data_files(lake.root)
    assert_gold_matches_silver(spark, lake)


def test_old_partitions_are_scanned_once_when_multiple_runs_retract_snapshot_rows(
    worked,
):
    rows = [
        make_quote("a", time_at(-48)),
        make_quote("b", time_at(-48)),
        make_quote("a", time_at(0)),
        make_quote("b", time_at(1), 2.0),
    ]
    files = [make_bronze_file(time_at(hour), [item("new", hour)]) for hour in range(2)]
    runs = [{"run_id": hour, "run_at": time_at(hour + 1, 5)} for hour in range(2)]
    tables = {"silver_quotes": rows, "bronze_files": files, "trigger_runs": runs}
    with patch.object(gold, "latest_snapshot", wraps=latest_snapshot) as snapshot_spy:
        report = worked(hourly_lake_cycle, "run_id", "id", "latest_price", **tables)
    assert report == [(0, "b", 2.0), (0, "new", 0.0), (1, "new", 1.0)]
    scanned_files = [
        path
        for call in snapshot_spy.call_args_list
        for path in call.args[0].inputFiles()
    ]
    assert sum("ingest_date=2024-02-28" in path for path in scanned_files) == 1


def test_runs_with_shared_baseline_match_full_refresh(spark, lake):
    earlier_rows = [
        make_quote("no date", time_at(-1), ingest_date=None),
        make_quote("no hour", time_at(-1), None, ingest_hour=None),
        make_quote(
            "no folder", time_at(-1), ingest_date="", ingest_hour="", symbol=None
        ),
        make_quote("no time", time_at(-1), ingest_ts_utc=None, ingest_hour="xx"),
        make_quote("unpadded", time_at(7), ingest_hour="7"),
        make_quote("misfiled", time_at(6), ingest_date="2024-01-01"),
        make_quote("misfiled", time_at(5)),
        make_quote("replaced twice", time_at(7)),
        make_quote("replaced twice", time_at(-1), ingest_ts_utc=""),
        *[make_quote("", time_at(-1))] * 2,
        make_quote(None, time_at(9)),
    ]
    coins = {"gone", "loaded", *(row["id"] for row in earlier_rows)}
    latest_rows = [make_quote(coin, time_at(8, 30), 9.0) for coin in coins]
    silver_table(lake.silver).append(make_silver_df(spark, *earlier_rows, *latest_rows))
    files = [
        make_bronze_file(time_at(7), [item("loaded", 2)]),
        make_bronze_file(time_at(8), [item("new")]),
    ]
    runs_df = make_df(
        spark,
        TRIGGER_RUN_SCHEMA,
        [{"run_id": hour, "run_at": time_at(hour, 5)} for hour in (8, 9)],
    )

    baseline = build_baseline_for_runs(runs_df, lake.root)
    gold.refresh_gold(spark, lake.silver, lake.gold, baseline)
    assert_gold_matches_silver(spark, lake)
    for _ in replay_runs(runs_df, make_bronze_df(spark, *files), lake.root, baseline):
        assert_gold_matches_silver(spark, lake)
    assert ("loaded", 2.0) in read_snapshot_prices(spark, lake)
    with pytest.raises(ValueError, match="settled"):
        gold.update_snapshot(spark, lake.silver, lake.gold, [(DAY, "05")], baseline)


def test_upsert_reports_merge_actions_and_is_idempotent(spark, lake):
    existing_rows = [
        make_quote("newer", time_at(1)),
        make_quote("older", time_at(1)),
        make_quote("same", time_at(1)),
    ]
    gold.upsert_snapshot(make_silver_df(spark, *existing_rows), lake.gold)
    updates_df = make_silver_df(
        spark,
        make_quote("newer", time_at(2), 2.0),
        make_quote("older", time_at(0), 9.0),
        existing_rows[2],
        make_quote("add", time_at()),
    )
    merge_actions = values(
        gold.upsert_snapshot(updates_df, lake.gold), "id", "merge_action"
    )
    assert merge_actions == [
        ("add", "inserted"),
        ("newer", "updated"),
        ("older", "kept"),
        ("same", "kept"),
    ]
    assert (
        values(gold.upsert_snapshot(updates_df, lake.gold), "merge_action")
        == ["kept"] * 4
    )
    assert read_snapshot_prices(spark, lake) == [
        ("add", 1.0),
        ("newer", 2.0),
        ("older", 1.0),
        ("same", 1.0),
    ]


def test_failed_upsert_leaves_previous_snapshot_readable_via_api_and_sql(
    spark, lake, monkeypatch
):
    def assert_price(expected_price):
        snapshot_df = run_sql(
            spark, database, "SELECT id, current_price FROM latest_snapshot"
        )
        assert (
            values(snapshot_df)
            == read_snapshot_prices(spark, lake)
            == [("a", expected_price), ("b", 1.0)]
        )

    def publish_with_task_failure(table, rows, *args, **options):
        original_publish(
            table,
            rows.withColumn("name", F.raise_error("id").cast("string")),
            *args,
            **options,
        )

    gold.upsert_snapshot(
        make_silver_df(spark, make_quote("a", time_at()), make_quote("b", time_at())),
        lake.gold,
    )
    register_lake(spark, lake, database := unique_database_name())
    updates_df = make_silver_df(spark, make_quote("a", time_at(1), 2.0))
    original_publish = VersionedTable.publish
    with monkeypatch.context() as patcher, pytest.raises(
        Exception, match="USER_RAISED"
    ):
        patcher.setattr(VersionedTable, "publish", publish_with_task_failure)
        gold.upsert_snapshot(updates_df, lake.gold)
    assert_price(1.0)

    with fail_on_call(file_system, "write_bytes"), pytest.raises(SimulatedCrash):
        gold.upsert_snapshot(updates_df, lake.gold)
    # Deliberately truncate the manifest to simulate a partial write.
    Path(snapshot_table(lake.gold).path, "_manifests", "2.json").write_text(
        '{"version": 2'
    )
    assert_price(1.0)

    gold.upsert_snapshot(updates_df, lake.gold)
    assert_price(2.0)


def test_upsert_rewrites_only_affected_bucket_and_cleans_up_old_versions(spark, lake):
    gold.upsert_snapshot(
        make_silver_df(spark, *(make_quote(f"c{n}", time_at()) for n in range(99))),
        lake.gold,
    )
    initial_files = data_files(lake.gold)
    for hour in range(1, 5):
        files_before = data_files(lake.gold)
        gold.upsert_snapshot(
            make_silver_df(
                spark,
                make_quote("c0", time_at(hour), hour),
                make_quote("c1", time_at()),
            ),
            lake.gold,
        )
        assert len(changed_folders(lake.gold, files_before)) == 1
    assert len(data_files(lake.gold)) == len(initial_files) + 2
    assert read_snapshot_prices(spark, lake)[:2] == [("c0", 4.0), ("c1", 1.0)]
