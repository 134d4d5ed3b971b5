"""Tests for parsing, formatting and resolving quote timestamps."""

import datetime as dt

from pyspark.sql import functions as F

from marketlake.functions.time import (
    HOUR,
    MINUTE,
    hour_partition,
    format_iso_timestamp,
    fit_bucket_width,
)
from marketlake.operators.quote_time import with_quote_time
from marketlake.operators.schedule import with_previous_hour
from marketlake.schemas import TRIGGER_RUN_SCHEMA
from tests.support.rows import time_at, make_df, make_quote, make_silver_df, values


def test_supported_timestamp_formats_parse_to_utc(spark):
    expected_timestamps = {
        "2024-03-01T07:30:00+00:00": time_at(7, 30),
        "2024-03-01T07:30:00.000120+00:00": time_at(7, 30, 120),
        "2024-03-01T07:30:00Z": time_at(7, 30),
        "2024-03-01T07:30:00": time_at(7, 30),
        "2024-03-01 07:30:00": time_at(7, 30),
        "2024-03-01T07:30": time_at(7, 30),
        "2024-03-01T07:30:00+05:30": time_at(2),
        "2024-03-01T07:30:00+0530": time_at(2),
        "2024-02-29T23:30:00-08:00": time_at(7, 30),
        "2024-03-01T07:30:00+00:00Z": time_at(7, 30),
        " 2024-03-01T07:30:00Z ": time_at(7, 30),
        "2024-03-01": time_at(),
    }
    rows = (
        make_quote("alpha", time_at(99), ingest_ts_utc=text)
        for text in expected_timestamps
    )
    resolved_df = with_quote_time(make_silver_df(spark, *rows))
    assert (
        dict(values(resolved_df, "ingest_ts_utc", "quote_time")) == expected_timestamps
    )


def test_invalid_timestamp_falls_back_to_partition_hour(spark):
    invalid_timestamps = [
        None,
        "",
        "junk",
        "now",
        "2024",
        "07:30:00",
        "2024-02-30T07:30:00+00:00",
    ]
    rows = [
        make_quote("alpha", time_at(), ingest_ts_utc=text, ingest_hour=hour)
        for text in invalid_timestamps
        for hour in ("7", "07")
    ]
    assert values(with_quote_time(make_silver_df(spark, *rows)), "quote_time") == [
        time_at(7)
    ] * len(rows)


def test_drops_rows_with_invalid_timestamp_and_partition(spark):
    partitions = [{"ingest_hour": hour} for hour in (None, "", "24", "xx", "-1", "7.0")]
    partitions += [
        {"ingest_date": date} for date in (None, "", "2024-02-30", "2024-3-1")
    ]
    rows = (
        make_quote("alpha", time_at(), ingest_ts_utc="junk", **partition)
        for partition in partitions
    )
    assert with_quote_time(make_silver_df(spark, *rows)).isEmpty()


def test_fallback_requires_both_partition_columns(spark):
    silver_df = make_silver_df(
        spark,
        make_quote("alpha", time_at(1)),
        make_quote("beta", time_at(1), ingest_ts_utc="junk"),
    )
    assert values(with_quote_time(silver_df.drop("ingest_hour")), "id") == ["alpha"]


def test_timestamp_formatting_matches_python(spark):
    pre_epoch = dt.datetime(1969, 12, 31, 23, 59, 59, 5, dt.UTC)
    times = [time_at(7, 5), time_at(7, 5, 120), time_at(micros=-1), pre_epoch]
    runs_df = make_df(spark, TRIGGER_RUN_SCHEMA, ({"run_at": time} for time in times))
    formatted_df = runs_df.withColumns(
        {"text": format_iso_timestamp("run_at"), **hour_partition("run_at")}
    )
    assert values(formatted_df, "text", "ingest_date", "ingest_hour") == sorted(
        (time.isoformat(), f"{time:%Y-%m-%d}", f"{time:%H}") for time in times
    )


def test_previous_hour_handles_midnight_and_leap_day(spark):
    times = [time_at(0, 5), time_at(1, micros=-1), time_at(1)]
    runs_df = make_df(spark, TRIGGER_RUN_SCHEMA, ({"run_at": time} for time in times))
    partition_label = F.concat_ws(" ", "ingest_date", "ingest_hour").alias("folder")
    assert values(
        with_previous_hour(runs_df).select("run_at", partition_label)
    ) == list(zip(times, ["2024-02-29 23", "2024-02-29 23", "2024-03-01 00"]))


def test_bucket_width_is_reduced_to_divide_span_evenly():
    assert fit_bucket_width(24 * HOUR, 15 * MINUTE) == 15 * MINUTE
    assert fit_bucket_width(24 * HOUR, 7 * HOUR) == HOUR
    assert fit_bucket_width(HOUR, HOUR) == 30 * MINUTE
