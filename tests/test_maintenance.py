"""Tests for retention, compaction, deduplication and validation of the Silver table."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marketlake.jobs import maintenance, serving
from marketlake.jobs.gold import refresh_gold
from marketlake.plans.maintenance import silver_compaction
from marketlake.plans.workspace import unique_database_name
from marketlake.schemas import SILVER_SCHEMA
from marketlake.sources.catalog import run_sql
from marketlake.sources.silver import read_silver, silver_table
from marketlake.sources.table import Table, store
from marketlake.streaming.runner import StreamConfig
from tests.support.compare import assert_same_rows, sql_result
from tests.support.rows import time_at, data_files, make_quote, make_silver_df, values


def test_retention_hides_expired_dates_from_silver_gold_and_catalog(spark, lake):
    rows = [
        make_quote("new", time_at(0)),
        make_quote("edge", time_at(-6 * 24)),
        make_quote("old", time_at(-6 * 24 - 1)),
    ]
    rows += [
        make_quote("undated", time_at(), ingest_date=date)
        for date in (None, "2024-99-99")
    ]
    silver_table(lake.silver).append(make_silver_df(spark, *rows))
    refresh_gold(spark, lake.silver, lake.gold)
    files_before = data_files(lake.silver)

    expired_dirs = maintenance.apply_retention(
        spark, lake.silver, lake.gold, keep_days=7
    )
    assert [path.rpartition("=")[2] for path in expired_dirs] == [
        "2024-02-23",
        "2024-99-99",
        "__HIVE_DEFAULT_PARTITION__",
    ]
    assert data_files(lake.silver) == files_before
    assert values(read_silver(spark, lake.silver), "id") == ["edge", "new"]
    table = silver_table(lake.silver)
    assert values(table.read(spark), "id") == ["edge", "new"]
    assert table.read(spark, [("2024-02-23",)]).isEmpty()
    streamed_ids = []
    writer = table.stream(spark).writeStream.foreachBatch(
        lambda batch_df, _: streamed_ids.extend(values(batch_df, "id"))
    )
    StreamConfig(lake.checkpoint("test")).start(writer).awaitTermination()
    assert streamed_ids == ["edge", "new"]
    with pytest.raises(ValueError, match="before 2024-02-24 expired"):
        maintenance.apply_retention(spark, lake.silver, lake.gold, keep_days=30)

    serving.register_lake(spark, lake, database := unique_database_name())
    assert values(run_sql(spark, database, serving.ROWS_PER_DATE)) == [
        ("2024-02-24", 1, 1, 1, 1),
        ("2024-03-01", 1, 1, 1, 1),
    ]


def test_compaction_preserves_rows_and_respects_target_file_size(spark, lake):
    rows = [
        make_quote(f"coin{i}", time_at(hour), i) for hour in range(6) for i in range(20)
    ]
    quotes = make_silver_df(spark, *rows, rows[0])
    silver_table(lake.silver).append(quotes)
    target = Table(lake.path("by_day"), SILVER_SCHEMA, ("ingest_date",))

    [small_file_summary] = maintenance.compact_silver(
        spark, lake.silver, target.path, 10_000
    ).collect()
    assert small_file_summary.file_count == len(data_files(target.path)) > 1
    [large_file_summary] = maintenance.compact_silver(
        spark, lake.silver, target.path
    ).collect()
    assert large_file_summary.file_count == len(data_files(target.path)) == 1
    assert_same_rows(target.read(spark), quotes)
    coin_ids = pq.read_table(target.path)["id"].to_pylist()
    assert coin_ids == sorted(coin_ids)


def test_compaction_summary_matches_sql_on_edge_cases(spark, odd_dir):
    summary = silver_compaction(spark, odd_dir).drop("file_count")
    assert_same_rows(summary, sql_result("baselines/day_summaries", odd_dir))


def test_compaction_raises_on_missing_rows(spark, lake, monkeypatch):
    silver_table(lake.silver).append(
        make_silver_df(spark, make_quote("a", time_at()), make_quote("b", time_at()))
    )
    monkeypatch.setattr(
        maintenance, "by_partition", lambda df, _: df.filter(F.col("id") == "a")
    )
    with pytest.raises(maintenance.IncompleteCopyError, match="2024-03-01"):
        maintenance.compact_silver(spark, lake.silver, lake.path("by_day"))


def test_compaction_rejects_target_overlapping_source(spark, lake):
    for target in (lake.silver + "/", f"file:{lake.silver}/by_day", lake.root):
        with pytest.raises(ValueError, match="apart"):
            maintenance.compact_silver(spark, lake.silver, target)


def test_deduplicates_quotes_across_timestamp_formats(spark, lake):
    invalid_ts_quote = make_quote("b", time_at(7), ingest_ts_utc="junk")
    quotes = make_silver_df(
        spark,
        make_quote("a", time_at(7), 1.0),
        make_quote("a", time_at(6), 2.0, ingest_ts_utc="2024-03-01T12:30:00+05:30"),
        invalid_ts_quote,
        invalid_ts_quote,
        {**invalid_ts_quote, "current_price": 5.0},
    )
    deduplicated = maintenance.write_deduplicated(quotes, lake.silver)
    assert values(deduplicated, "id", "current_price", "copies") == [
        ("a", 2.0, 2),
        ("b", 1.0, 2),
        ("b", 5.0, 1),
    ]
    partition_dirs = {Path(path).parent.name for path in data_files(lake.silver)}
    assert partition_dirs == {"ingest_hour=06", "ingest_hour=07"}


def test_repartition_moves_quotes_to_event_hour_and_is_idempotent(spark, lake):
    rows = [
        make_quote("kept", time_at(7)),
        make_quote("unpadded", time_at(7), ingest_hour="7"),
    ]
    rows += [
        make_quote("late", time_at(-1), ingest_date="2024-03-01"),
        make_quote("lost", time_at(), ingest_ts_utc="", ingest_hour="xx"),
    ]
    silver_table(lake.silver).append(make_silver_df(spark, *rows))
    files_before = data_files(lake.silver)
    for _ in range(2):
        repartitioned = maintenance.repartition_by_event_time(
            spark, lake.silver, lake.path("copy")
        )
        assert values(
            repartitioned,
            "id",
            "ingest_date",
            "ingest_hour",
            "old_hour",
            "refile_action",
        ) == [
            ("kept", "2024-03-01", "07", "07", "kept"),
            ("late", "2024-02-29", "23", "23", "moved"),
            ("lost", None, None, "xx", "quarantined"),
            ("unpadded", "2024-03-01", "07", "7", "moved"),
        ]
    assert data_files(lake.silver) == files_before
    second_pass = maintenance.repartition_by_event_time(
        spark, lake.path("copy"), lake.path("again")
    )
    assert values(second_pass, "refile_action") == ["kept"] * 3


def test_repartition_does_not_reread_valid_source_partitions(spark, lake, monkeypatch):
    def store_and_corrupt_source(*args):
        stored = store(*args)
        for file in Path(lake.silver).glob("*/ingest_hour=07/*.parquet"):
            # Deliberately corrupt the file so that any subsequent read fails.
            file.write_text("not Parquet")
        return stored

    rows = [
        make_quote("kept", time_at(7)),
        make_quote("lost", time_at(), ingest_ts_utc=None, ingest_hour="xx"),
    ]
    silver_table(lake.silver).append(make_silver_df(spark, *rows))
    monkeypatch.setattr(maintenance, "store", store_and_corrupt_source)
    repartitioned = maintenance.repartition_by_event_time(
        spark, lake.silver, lake.path("copy")
    )
    assert values(repartitioned, "id", "refile_action") == [
        ("kept", "kept"),
        ("lost", "quarantined"),
    ]


@pytest.mark.parametrize(
    "actions",
    [(), ("kept",), ("quarantined",), ("kept", "moved", "quarantined")],
    ids="+".join,
)
def test_repartition_handles_duplicates_nulls_and_invalid_partitions(
    spark, lake, actions
):
    invalid_partitions = [
        {"ingest_date": date} for date in (None, "", "2024-02-30", "2024-3-1")
    ]
    invalid_partitions += [{"ingest_hour": hour} for hour in (None, "", "24", "007")]
    rows_by_action = {
        "kept": [
            make_quote("kept", time_at(7), ingest_ts_utc=None),
            make_quote(None, time_at(7), name="kept"),
        ],
        "moved": [
            make_quote("moved", time_at(), **partition)
            for partition in invalid_partitions
        ],
        "quarantined": [
            make_quote("quarantined", time_at(), ingest_ts_utc="", **p)
            for p in invalid_partitions
        ],
    }
    source_rows = [row for action in actions for row in rows_by_action[action]] * 2
    silver_table(lake.silver).append(make_silver_df(spark, *source_rows))
    repartitioned = maintenance.repartition_by_event_time(
        spark, lake.silver, lake.path("copy")
    )
    assert values(repartitioned, "name", "refile_action") == sorted(
        (row["name"],) * 2 for row in source_rows
    )


@pytest.mark.parametrize("lost", ["timed", "untimed"])
def test_repartition_raises_on_missing_rows(spark, lake, monkeypatch, lost):
    def store_with_missing_row(df, *args):
        return store(df.filter(F.col("id") != lost), *args)

    rows = [
        make_quote("timed", time_at()),
        make_quote("untimed", time_at(), ingest_ts_utc=None, ingest_hour="xx"),
    ]
    silver_table(lake.silver).append(make_silver_df(spark, *rows))
    monkeypatch.setattr(maintenance, "store", store_with_missing_row)
    with pytest.raises(
        maintenance.IncompleteCopyError, match="1 rows .* the source has 2"
    ):
        maintenance.repartition_by_event_time(spark, lake.silver, lake.path("copy"))


def test_invalid_row_is_quarantined_once_with_all_failed_rules(spark, lake):
    quotes = make_silver_df(
        spark,
        make_quote("fine", time_at(), high_24h=float("nan"), low_24h=float("nan")),
        make_quote(" ", time_at(), -1.0, high_24h=2.0, low_24h=3.0),
    )
    maintenance.check_values(quotes, lake.path("quarantine"))
    assert values(
        spark.read.parquet(lake.path("quarantine")), "id", "failed_rules"
    ) == [(" ", ["blank_id", "bad_price", "range_inverted", "price_outside_range"])]
