"""End-to-end CLI tests, from captured API responses to SQL queries."""

import shlex
import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from marketlake import cli
from marketlake.plans.registry import named_queries
from marketlake.schemas import RESPONSE_SCHEMA
from marketlake.sources.gold import read_snapshot
from marketlake.sources.silver import read_silver
from tests.support.compare import assert_gold_matches_silver
from tests.support.rows import (
    make_arrow_table,
    time_at,
    make_bronze_file,
    item,
    write_bronze_files,
    make_response,
    values,
    write_data_dir,
)


@pytest.fixture
def data_dir(tmp_path):
    responses = [
        make_response(n, time_at(hour), [item("alpha", hour)])
        for n, hour in enumerate((7, 8, 24))
    ]
    runs = [{"run_id": 1, "run_at": time_at(8, 5)}]
    return write_data_dir(tmp_path, api_responses=responses, trigger_runs=runs)


@pytest.fixture
def run(spark, capsys):
    def run_command(command_line):
        cli.execute(spark, cli.build_parser().parse_args(shlex.split(command_line)))
        return capsys.readouterr().out

    return run_command


def test_batch_commands_build_and_maintain_lake(spark, lake, data_dir, run):
    bronze_arg = f"--bronze {lake.bronze}"
    silver_arg = f"--silver {lake.silver}"
    gold_arg = f"--gold {lake.gold}"
    run(f"land --responses {data_dir}/api_responses.parquet {bronze_arg} --source desk")
    run(f"load-hour {bronze_arg} {silver_arg} --date 2024-03-01 --hour 07")
    assert values(read_silver(spark, lake.silver), "source", "current_price") == [
        ("desk", 7.0)
    ]

    assert "loaded" in run(f"hourly --lake {lake.root} --run-at 2024-03-01T09:05Z")
    run(f"check-gold {silver_arg} {gold_arg} --output {lake.path('audit')}")
    audit_df = spark.read.parquet(lake.path("audit"))
    assert values(audit_df, "ingest_hour", "fate") == [(7, "added")]

    runs_arg = f"--runs {data_dir}/trigger_runs.parquet"
    assert (
        run(f"catch-up {runs_arg} --lake {lake.root} --since 2024-03-02").count(
            "no_run"
        )
        == 1
    )
    assert values(read_snapshot(spark, lake.gold), "current_price") == [24.0]

    run(f"backfill {bronze_arg} {silver_arg}")
    run(f"refresh {silver_arg} {gold_arg}")
    assert_gold_matches_silver(spark, lake)

    assert run(f"lineage {bronze_arg}").count("alpha") == 3
    [key, *_] = values(spark.read.parquet(f"{lake.bronze}_receipts"), "object_key")
    assert "desk" in run(f"envelopes {key} {bronze_arg}")
    run(
        f"load-missing {bronze_arg} --silver {lake.path('wider')} --further 'max_supply double'"
    )
    run(f"refile --silver {lake.path('wider')} --target {lake.path('refiled')}")
    assert values(spark.read.parquet(lake.path("refiled")), "max_supply") == [None] * 3
    assert "ok" in run(f"check-bronze {bronze_arg} --target {lake.path('bad_files')}")
    assert "bad_price" in run(
        f"check-silver {silver_arg} --target {lake.path('bad_rows')}"
    )
    assert "2024-03-02" in run(f"compact {silver_arg} --target {lake.path('by_day')}")
    run(f"deduplicate {silver_arg} --target {lake.path('distinct')}")
    assert values(spark.read.parquet(lake.path("distinct")), "copies") == [1, 1, 1]
    assert (
        run(f"expire {silver_arg} {gold_arg} --keep-days 1")
        == f"{lake.silver}/ingest_date=2024-03-01\n"
    )


def test_streaming_commands_maintain_lake_without_batch_jobs(
    spark, lake, tmp_path, run
):
    responses = [
        make_response(1, time_at(7), [item("alpha", 2), item("alpha", 40)]),
        make_response(2, time_at(7, 5), http_status=429),
    ]
    pq.write_to_dataset(
        make_arrow_table(RESPONSE_SCHEMA, responses), tmp_path / "inbox"
    )
    for command in ("land-stream", "watch-polls"):
        run(f"{command} --responses {tmp_path / 'inbox'} --lake {lake.root}")
    for command in ("stream", "watch-prices"):
        run(f"{command} --lake {lake.root}")

    statement = "SELECT sum(current_price) FROM silver JOIN daily_aggregates USING (id)"
    assert "42.0" in run(f"sql '{statement}' --lake {lake.root} --database streamed")
    for table, expected_count in {"polls": 2, "outages": 1, "alerts": 4}.items():
        assert spark.read.parquet(lake.path(table)).count() == expected_count


def test_hourly_windows_close_based_on_file_landing_times(spark, lake, run):
    write_bronze_files(
        lake.bronze,
        make_bronze_file(time_at(7), [item("alpha", 1)]),
        make_bronze_file(time_at(7, 55), [item("alpha", 3)], landed_at=time_at(8, 5)),
        make_bronze_file(time_at(8, 10), [item("alpha", 5)]),
        make_bronze_file(time_at(7, 50), [item("alpha", 99)], landed_at=time_at(8, 15)),
    )
    run(f"close-hours --lake {lake.root} --max-files 1")
    closed_hours_df = spark.read.parquet(lake.path("closed_hours"))
    assert values(closed_hours_df, "window_start", "avg_price") == [(time_at(7), 2.0)]


def test_watch_prices_requires_stream_written_silver(lake, run):
    with pytest.raises(ValueError, match="written by a stream"):
        run(f"watch-prices --lake {lake.root}")


@pytest.mark.parametrize("command", ["check-bronze --bronze", "check-silver --silver"])
def test_rejects_target_path_overlapping_source(lake, run, command):
    with pytest.raises(ValueError, match="apart"):
        run(f"{command} {lake.silver} --target {lake.root}")


def test_list_prints_all_named_queries(capsys):
    cli.main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == [
        *named_queries()
    ]


def test_entry_point_runs_full_pipeline_with_relative_paths(data_dir, monkeypatch):
    monkeypatch.setenv("PYTHONPATH", str(Path(cli.__file__).parents[1]))
    cli_args = (
        "--local 2 run --responses api_responses.parquet --lake lake --output report"
    )
    command = [sys.executable, "-m", "marketlake", *cli_args.split()]
    subprocess.run(command, cwd=data_dir, check=True, timeout=600)
    report = pq.read_table(Path(data_dir, "report")).sort_by("ingest_date")
    assert report["avg_price"].to_pylist() == [7.5, 24.0]
