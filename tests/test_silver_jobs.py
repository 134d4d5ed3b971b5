"""Tests for Bronze-to-Silver loads: partition overwrites, skipped loads and resumable backfills."""

import datetime as dt
from pathlib import Path

import pytest

from marketlake.jobs import silver
from marketlake.schemas import TRIGGER_RUN_SCHEMA
from marketlake.sources.bronze import read_bronze
from marketlake.sources.silver import read_silver, silver_table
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

DAY = "2024-03-01"


def read_silver_keys(spark, lake):
    return values(read_silver(spark, lake.silver), "ingest_hour", "id")


def test_rerun_overwrites_only_target_partition(spark, lake):
    write_bronze_files(
        lake.bronze,
        make_bronze_file(time_at(7), [item("a")]),
        make_bronze_file(time_at(8), [item("b")]),
    )
    assert silver.load_hour(spark, lake.bronze + "/", lake.silver + "/", DAY, "07") == [
        (DAY, "07")
    ]
    assert read_silver_keys(spark, lake) == [("07", "a")]
    silver.load_hour(spark, lake.bronze, lake.silver, DAY, "08")

    files_before = data_files(lake.silver)
    write_bronze_files(lake.bronze, make_bronze_file(time_at(7, 55), [item("late")]))
    silver.load_hour(spark, lake.bronze, lake.silver, DAY, "07")
    assert read_silver_keys(spark, lake) == [("07", "a"), ("07", "late"), ("08", "b")]
    assert changed_folders(lake.silver, files_before) == [
        f"ingest_date={DAY}/ingest_hour=07"
    ]


def test_read_bronze_lists_only_requested_partitions(spark, lake):
    write_bronze_files(
        lake.bronze,
        make_bronze_file(time_at(7), object_key="x"),
        make_bronze_file(time_at(8)),
    )
    [path] = read_bronze(spark, lake.bronze, [(DAY, "07"), (DAY, "09")]).inputFiles()
    assert path.endswith("ingest_hour=07/markets_x.json")


def test_load_writes_nothing_for_missing_or_empty_partition(spark, lake):
    assert silver.load_hour(spark, lake.bronze, lake.silver, DAY, "07") == []
    Path(lake.bronze, f"ingest_date={DAY}", "ingest_hour=07").mkdir(parents=True)
    assert silver.load_hour(spark, lake.bronze, lake.silver, DAY, "07") == []
    assert read_bronze(spark, lake.bronze).isEmpty()
    assert not Path(lake.silver).exists()


def test_empty_load_preserves_existing_partition(spark, lake):
    silver_table(lake.silver).append(
        make_silver_df(spark, make_quote("old", time_at(7)))
    )
    write_bronze_files(
        lake.bronze,
        make_bronze_file(time_at(7), [item(None)]),
        make_bronze_file(time_at(8), content=""),
    )
    assert silver.load_hour(spark, lake.bronze, lake.silver, DAY, "07") == []
    assert silver.load_hour(spark, lake.bronze, lake.silver, DAY, "08") == []
    assert read_silver_keys(spark, lake) == [("07", "old")]


def test_load_overwrites_only_exactly_matching_partition(spark, lake):
    rows = (
        make_quote("old", time_at(7), ingest_hour=hour) for hour in ("07", "7", None)
    )
    silver_table(lake.silver).append(make_silver_df(spark, *rows))
    silver.load_files(
        make_bronze_df(spark, make_bronze_file(time_at(7), [item("new")])), lake.silver
    )
    assert read_silver_keys(spark, lake) == [(None, "old"), ("07", "new"), ("7", "old")]


def test_load_previous_hour_uses_utc_and_reports_skip_reason(spark, lake):
    write_bronze_files(lake.bronze, make_bronze_file(time_at(-1), [item("a")]))
    tokyo_time = time_at(0, 5).astimezone(dt.timezone(dt.timedelta(hours=9)))
    loaded = silver.load_previous_hour(spark, lake.bronze, lake.silver, tokyo_time)
    assert loaded == silver.HourlyLoadResult("2024-02-29", "23", "loaded")
    skipped = silver.load_previous_hour(spark, lake.bronze, lake.silver, time_at(1, 5))
    assert skipped == silver.HourlyLoadResult(
        DAY, "00", "skipped", "raw_partition_missing"
    )
    assert read_silver_keys(spark, lake) == [("23", "a")]
    with pytest.raises(ValueError, match="time zone"):
        silver.load_previous_hour(
            spark, lake.bronze, lake.silver, dt.datetime(2024, 3, 1)
        )


@pytest.mark.parametrize(
    "after", [False, True], ids=["before a load", "before its record"]
)
def test_interrupted_backfill_resumes_with_pending_partitions(spark, lake, after):
    write_bronze_files(
        lake.bronze,
        *(make_bronze_file(time_at(hour), [item("a")]) for hour in range(3)),
    )
    with fail_on_call(silver, "load_files", number=2, after=after), pytest.raises(
        SimulatedCrash
    ):
        silver.backfill(spark, lake.bronze, lake.silver, hours_per_step=2)

    files_before = data_files(lake.silver)
    assert silver.backfill(spark, lake.bronze, lake.silver) == [(DAY, "02")]
    assert changed_folders(lake.silver, files_before) == [
        f"ingest_date={DAY}/ingest_hour=02"
    ]
    assert read_silver_keys(spark, lake) == [("00", "a"), ("01", "a"), ("02", "a")]
    assert silver.backfill(spark, lake.bronze, lake.silver) == []


def test_backfill_with_new_name_reloads_all_partitions(spark, lake):
    write_bronze_files(lake.bronze, make_bronze_file(time_at(), [item("a")]))
    for name in ("first", "second"):
        assert silver.backfill(spark, lake.bronze, lake.silver, name=name) == [
            (DAY, "00")
        ]
    assert read_silver_keys(spark, lake) == [("00", "a")]


def test_catch_up_reloads_only_incomplete_partitions(spark, lake):
    run_times = [time_at(1, 5), time_at(1, 30), time_at(2, 5), time_at(3, 5)]
    runs = make_df(
        spark,
        TRIGGER_RUN_SCHEMA,
        ({"run_id": n, "run_at": t} for n, t in enumerate(run_times)),
    )
    bronze_files = make_bronze_df(
        spark,
        make_bronze_file(time_at(0), [item("first run")]),
        make_bronze_file(time_at(0), [item("second run")], landed_at=time_at(1, 30)),
        make_bronze_file(time_at(1), [item("in time")]),
        make_bronze_file(time_at(1), [item("late")], landed_at=time_at(2, 5, 1)),
        make_bronze_file(time_at(2), [item("all late")], landed_at=time_at(9)),
        make_bronze_file(time_at(3), [item("no run")]),
    )
    silver.run_schedule(runs, bronze_files, lake.silver)
    assert read_silver_keys(spark, lake) == [
        ("00", "first run"),
        ("00", "second run"),
        ("01", "in time"),
    ]

    files_before = data_files(lake.silver)
    report = silver.catch_up(runs, bronze_files, lake.silver)
    assert values(report, "ingest_hour", "reason", "rows_before", "rows_after") == [
        ("01", "late_files", 1, 2),
        ("02", "skipped", 0, 1),
        ("03", "no_run", 0, 1),
    ]
    assert [folder[-2:] for folder in changed_folders(lake.silver, files_before)] == [
        "01",
        "02",
        "03",
    ]
    assert len(read_silver_keys(spark, lake)) == 6
