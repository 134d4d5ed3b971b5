"""Multi-batch streaming tests: late and out-of-order data, restarts and batch replays."""

import json
import uuid
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from marketlake.jobs.serving import ROWS_PER_DATE, register_lake
from marketlake.jobs.silver import backfill, load_files, load_hour
from marketlake.operators.bronze_checks import folder_inventory
from marketlake.operators.flatten import flatten_quotes
from marketlake.plans.streams import stream_hourly_windows
from marketlake.plans.workspace import unique_database_name
from marketlake.schemas import (
    RESPONSE_PAYLOAD_SCHEMA,
    BRONZE_FILE_SCHEMA,
    RESPONSE_SCHEMA,
    SILVER_SCHEMA,
)
from marketlake.sources.bronze import read_bronze, stream_bronze
from marketlake.sources.catalog import run_sql
from marketlake.sources.gold import read_snapshot
from marketlake.sources.silver import read_silver, silver_table
from marketlake.streaming import alerts, hourly_windows, layers, polls
from marketlake.streaming.runner import (
    StreamConfig,
    merge_partial_aggregates,
    await_streams,
)
from tests.support.compare import (
    assert_gold_matches_silver,
    assert_same_rows,
    sql_result,
)
from tests.support.faults import fail_on_call
from tests.support.odd_market import generate_edge_case_tables
from tests.support.rows import (
    make_arrow_table,
    time_at,
    make_bronze_file,
    make_bronze_df,
    changed_folders,
    data_files,
    envelope,
    make_df,
    item,
    write_bronze_files,
    make_response,
    values,
    write_data_dir,
)

EDGE_CASE_TABLES = generate_edge_case_tables()


class StreamInput:
    """A Parquet streaming source that tests can append rows to."""

    def __init__(self, spark, lake, schema):
        self.folder = Path(lake.path("inbox"))
        self.schema = schema
        self.folder.mkdir(parents=True)
        self.stream = spark.readStream.schema(schema).parquet(str(self.folder))

    def deliver(self, rows):
        pq.write_table(
            make_arrow_table(self.schema, rows),
            self.folder / f"{uuid.uuid4().hex}.parquet",
        )


@pytest.fixture
def run(lake):
    return StreamConfig(lake.checkpoint("test"))


@pytest.fixture(scope="module")
def expected(odd_dir):
    return lambda name: sql_result(name, odd_dir)


def delete_last_commit(checkpoint):
    """Delete the latest checkpoint commit to simulate a crash between a batch's write and commit."""
    commits_dir = Path(checkpoint, "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def feed_with_restarts(source, rows, config, start_stream):
    """Stream the rows as two interleaved batches in separate runs, then replay the second batch."""
    for batch_rows in (rows[::2], rows[1::2]):
        source.deliver(batch_rows)
        start_stream(source.stream).awaitTermination()
    delete_last_commit(config.checkpoint)
    start_stream(source.stream).awaitTermination()


def test_bronze_stream_writes_each_response_exactly_once(spark, lake, run, expected):
    feed_with_restarts(
        StreamInput(spark, lake, RESPONSE_SCHEMA),
        EDGE_CASE_TABLES["api_responses"],
        run,
        lambda responses: layers.start_bronze_stream(responses, lake.bronze, run),
    )
    inventory_df = folder_inventory(read_bronze(spark, lake.bronze))
    assert_same_rows(inventory_df, expected("stream_land_bronze"))
    partition_df = read_bronze(spark, lake.bronze, [("2024-03-01", "00")])
    assert set(values(partition_df, "ingest_hour")) == {"00"}


def test_late_file_rewrites_only_affected_partitions(spark, lake):
    write_bronze_files(
        lake.bronze,
        *(make_bronze_file(time_at(hour), [item("a", hour)]) for hour in (7, 8, 24)),
    )
    await_streams(layers.start_lake_streams(spark, lake))
    silver_files = data_files(lake.silver)
    gold_files = data_files(lake.gold)

    # The second file is intentionally truncated.
    late_files = [
        make_bronze_file(time_at(7, 5), [item("a", 9), item("b")]),
        make_bronze_file(time_at(8), content='{"da'),
    ]
    write_bronze_files(lake.bronze, *late_files)
    await_streams(layers.start_lake_streams(spark, lake))
    for stream_name in ("silver", "gold"):
        delete_last_commit(lake.checkpoint(stream_name))
    await_streams(layers.start_lake_streams(spark, lake))

    assert values(read_silver(spark, lake.silver), "current_price") == [
        1.0,
        7.0,
        8.0,
        9.0,
        24.0,
    ]
    assert_gold_matches_silver(spark, lake)
    assert changed_folders(lake.silver, silver_files) == [
        "ingest_date=2024-03-01/ingest_hour=07"
    ]
    assert [
        folder.partition("/part=")[0]
        for folder in changed_folders(lake.gold, gold_files)
    ] == [
        "daily_aggregates/ingest_date=2024-03-01",
        "hourly_aggregates/ingest_date=2024-03-01/ingest_hour=7",
        "latest_snapshot",
    ]


def test_month_old_file_propagates_to_silver_gold_and_sql(spark, lake):
    database = unique_database_name()
    expected_rows = []
    register_lake(spark, lake, database)
    for day, coin in [(0, "new"), (-30, "restored")]:
        write_bronze_files(
            lake.bronze, make_bronze_file(time_at(24 * day), [item(coin)])
        )
        await_streams(layers.start_lake_streams(spark, lake))
        expected_rows.insert(0, (f"{time_at(24 * day):%Y-%m-%d}", 1, 1, 1, 1))
        assert values(run_sql(spark, database, ROWS_PER_DATE)) == expected_rows
    register_lake(spark, lake, new_database := unique_database_name())
    assert values(run_sql(spark, new_database, "SELECT ingest_hour FROM silver")) == [
        ("00",),
        ("00",),
    ]


def test_all_load_modes_parse_each_file_as_one_json_document(spark, lake, run):
    plain_json = envelope(time_at(), [item("plain")])
    pretty_json = json.dumps(
        json.loads(envelope(time_at(), [item("pretty")])), indent=2
    )
    # The last three are intentionally malformed.
    payloads = [
        f"{plain_json}\n",
        pretty_json.replace("\n", "\r\n"),
        f'{plain_json}\n{{"da',
        f"{plain_json}\n{plain_json}",
        "",
    ]
    files = [make_bronze_file(time_at(), content=payload) for payload in payloads]
    write_bronze_files(lake.bronze, *files)
    load_hour(spark, lake.bronze, lake.path("hour"), "2024-03-01", "00")
    backfill(spark, lake.bronze, lake.path("backfill"))
    layers.start_silver_stream(
        stream_bronze(spark, lake.bronze), lake.path("stream"), run
    ).awaitTermination()

    expected_df = flatten_quotes(make_bronze_df(spark, *files))
    assert values(expected_df, "id") == ["plain", "pretty"]
    for name in ("hour", "backfill", "stream"):
        assert_same_rows(silver_table(lake.path(name)).read(spark), expected_df)


def test_state_files_read_per_batch_stay_constant(spark, lake):
    def merge_counts(df):
        return df.groupBy("hour").agg(F.sum("rows").alias("rows"))

    partials_df = spark.sql("SELECT '07' AS hour, 1L AS rows")
    for batch_id in [*range(30), 29]:
        state, manifest = merge_partial_aggregates(
            partials_df, batch_id, lake.root, merge_counts, F.col("hour")
        )
        assert len(state.read(spark, manifest.changed).inputFiles()) == 1
    assert values(state.read(spark)) == [("07", 30)]
    assert len(data_files(lake.root)) == 3
    with pytest.raises(ValueError, match="batches before 31"):
        merge_partial_aggregates(
            partials_df, 31, lake.root, merge_counts, F.col("hour")
        )


def test_streams_can_start_with_empty_bronze_directory(spark, lake):
    Path(lake.bronze).mkdir(parents=True)
    streams = layers.start_lake_streams(spark, lake, interval="200 milliseconds")
    try:
        write_bronze_files(lake.bronze, make_bronze_file(time_at(7), [item("a", 2)]))
        for stream in [streams[0], *streams, streams[1]]:
            stream.processAllAvailable()
    finally:
        for stream in streams:
            stream.stop()
    assert values(read_snapshot(spark, lake.gold), "id", "ingest_hour") == [("a", "07")]
    assert_gold_matches_silver(spark, lake)


def test_stream_failure_stops_all_lake_streams(spark, lake):
    write_bronze_files(lake.bronze, make_bronze_file(time_at(7), [item("a")]))
    with fail_on_call(layers, "add_to_gold"), pytest.raises(StreamingQueryException):
        await_streams(
            layers.start_lake_streams(spark, lake, interval="200 milliseconds")
        )
    assert spark.streams.active == []


def test_streams_and_batch_loads_cannot_share_output_path(spark, lake, run):
    file = make_bronze_file(time_at(7), [item("a")])
    write_bronze_files(lake.bronze, file)
    bronze_df = stream_bronze(spark, lake.bronze)
    load_files(make_bronze_df(spark, file), lake.path("loaded"))
    with pytest.raises(ValueError, match="holds batch output"):
        layers.start_silver_stream(bronze_df, lake.path("loaded"), run)

    layers.start_silver_stream(bronze_df, lake.silver, run).awaitTermination()
    with pytest.raises(ValueError, match="written by a stream"):
        load_files(make_bronze_df(spark, file), lake.silver)
    assert values(silver_table(lake.silver).read(spark), "id") == ["a"]


def test_hourly_window_is_emitted_once_and_state_is_evicted(spark, lake, run):
    source = StreamInput(spark, lake, BRONZE_FILE_SCHEMA)
    table = hourly_windows.closed_hours_table(lake.gold)

    def process_files(*files):
        source.deliver(files)
        windows_df = hourly_windows.closed_hours(source.stream)
        stream = hourly_windows.start_closed_hours_stream(windows_df, table.path, run)
        stream.awaitTermination()
        state_row_count = stream.lastProgress.stateOperators[0].numRowsTotal
        return values(table.read(spark), "window_start", "avg_price"), state_row_count

    # A future timestamp from one poller's clock skew must not close hour 0 for the others.
    future_dated_file = make_bronze_file(
        time_at(5, 30), [item("a", 50)], landed_at=time_at(0, 30)
    )
    assert (
        process_files(make_bronze_file(time_at(0), [item("a", 1)]), future_dated_file)[
            0
        ]
        == []
    )

    on_time_file = make_bronze_file(
        time_at(0, 59), [item("a", 3)], landed_at=time_at(1, 10, -1)
    )
    late_file = make_bronze_file(
        time_at(0, 59), [item("a", 99)], landed_at=time_at(1, 10)
    )
    next_hour_file = make_bronze_file(time_at(1, 10), [item("a", 7)])
    # The remaining state rows are for quotes in hours 1 and 5 and file arrivals in hour 1.
    assert process_files(on_time_file, late_file, next_hour_file) == (
        [(time_at(0), 2.0)],
        3,
    )

    delete_last_commit(run.checkpoint)
    assert process_files({**late_file, "landed_at": time_at(1, 20)}) == (
        [(time_at(0), 2.0)],
        3,
    )


def test_completed_replay_closes_windows_by_max_quote_time_only(spark, tmp_path):
    future_dated_file = make_bronze_file(
        time_at(3, 10), [item("a")], landed_at=time_at(0)
    )
    files = [
        future_dated_file,
        make_bronze_file(time_at(1), [item("a")]),
        make_bronze_file(time_at(2), [item("a")]),
    ]
    windows_df = stream_hourly_windows(
        spark, write_data_dir(tmp_path, bronze_files=files)
    )
    assert values(windows_df, "window_start") == [time_at(1), time_at(2)]


def test_max_quote_time_from_earlier_batch_closes_last_window(spark, tmp_path):
    files = [
        make_bronze_file(time_at(40), [item("a")], landed_at=time_at(0)),
        make_bronze_file(time_at(25), [item("a")]),
    ]
    windows_df = stream_hourly_windows(
        spark, write_data_dir(tmp_path, bronze_files=files)
    )
    assert values(windows_df, "window_start") == [time_at(25)]


def test_replay_evicts_state_between_batches(spark, lake, run, monkeypatch):
    streams = []
    original_start = hourly_windows.start_closed_hours_stream

    def start_and_record(*args):
        streams.append(original_start(*args))
        return streams[-1]

    monkeypatch.setattr(hourly_windows, "start_closed_hours_stream", start_and_record)
    bronze_df = make_bronze_df(
        spark, *(make_bronze_file(time_at(hour, 30), [item("a")]) for hour in range(72))
    )
    hourly_windows.replay_closed_hours(bronze_df, lake.gold, run.checkpoint)
    [stream] = streams
    batches = [
        batch for batch in stream.recentProgress if "addBatch" in batch.durationMs
    ]
    no_data_batches = [batch for batch in batches if batch.numInputRows == 0]
    # State retains the open window's quotes and arrivals, plus the final end-of-archive marker.
    assert [batch.stateOperators[0].numRowsTotal for batch in no_data_batches] == [
        2,
        2,
        3,
    ]
    assert not stream.isActive
    windows_df = hourly_windows.closed_hours_table(lake.gold).read(spark)
    assert values(windows_df, "window_start") == [time_at(hour) for hour in range(71)]


def test_streaming_snapshot_matches_batch_snapshot(spark, lake, run, expected):
    feed_with_restarts(
        StreamInput(spark, lake, SILVER_SCHEMA),
        EDGE_CASE_TABLES["silver_quotes"],
        run,
        lambda quotes: layers.start_snapshot_stream(quotes, lake.gold, run),
    )
    assert_same_rows(
        read_snapshot(spark, lake.gold), expected("stream_latest_snapshot")
    )


def test_polls_are_deduplicated_across_restarts(spark, lake, run):
    table = polls.poll_table(lake.path("polls"))
    response_rows = EDGE_CASE_TABLES["api_responses"]
    feed_with_restarts(
        StreamInput(spark, lake, RESPONSE_SCHEMA),
        response_rows,
        run,
        lambda responses: polls.start_distinct_poll_stream(responses, table.path, run),
    )
    distinct_df = make_df(spark, RESPONSE_PAYLOAD_SCHEMA, response_rows).distinct()
    assert distinct_df.count() < len(response_rows)
    assert_same_rows(
        table.read(spark).select(*RESPONSE_PAYLOAD_SCHEMA.names), distinct_df
    )


def test_alerts_are_independent_of_batch_boundaries(spark, lake, run, expected):
    table = alerts.alert_table(lake.path("alerts"))
    feed_with_restarts(
        StreamInput(spark, lake, SILVER_SCHEMA),
        EDGE_CASE_TABLES["silver_quotes"],
        run,
        lambda quotes: alerts.start_alert_stream(quotes, table.path, run),
    )
    assert_same_rows(
        table.read(spark).drop(*table.partition_by), expected("stream_price_alerts")
    )


def test_outages_are_independent_of_batch_boundaries(spark, lake, run, expected):
    table = polls.outage_table(lake.path("outages"))
    feed_with_restarts(
        StreamInput(spark, lake, RESPONSE_SCHEMA),
        EDGE_CASE_TABLES["api_responses"],
        run,
        lambda responses: polls.start_outage_stream(responses, table.path, run),
    )
    assert_same_rows(
        table.read(spark).drop("end_date"), expected("stream_poll_outages")
    )


def test_late_failure_merges_two_outages_across_midnight(spark, lake, run):
    source = StreamInput(spark, lake, RESPONSE_SCHEMA)
    table = polls.outage_table(lake.path("outages"))

    def process_failures(*minutes):
        source.deliver(
            make_response(m, time_at(0, m), http_status=502) for m in minutes
        )
        polls.start_outage_stream(source.stream, table.path, run).awaitTermination()
        return values(
            table.read(spark), "first_failure", "last_failure", "failure_count"
        )

    assert process_failures(-15, 15) == [
        (time_at(0, -15), time_at(0, -15), 1),
        (time_at(0, 15), time_at(0, 15), 1),
    ]
    assert process_failures(0) == [(time_at(0, -15), time_at(0, 15), 3)]
