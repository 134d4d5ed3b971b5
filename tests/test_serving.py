"""Tests for catalog registration and SQL queries over lake tables."""

from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F

from marketlake.jobs import serving
from marketlake.jobs.gold import refresh_gold, update_gold
from marketlake.jobs.whole_lake import run_lake
from marketlake.plans.workspace import unique_database_name
from marketlake.schemas import RESPONSE_SCHEMA
from marketlake.sources import catalog
from marketlake.sources.silver import silver_table
from tests.support.rows import (
    time_at,
    data_files,
    make_df,
    item,
    make_quote,
    make_response,
    make_silver_df,
    values,
)


@pytest.fixture
def database(spark, lake):
    name = unique_database_name()
    catalog.create_database(spark, name, lake.path("warehouse"))
    return name


def test_report_accumulates_across_pipeline_runs(spark, lake, database):
    run_lake(
        make_df(spark, RESPONSE_SCHEMA, [make_response(1, time_at(7), [item("a", 1)])]),
        lake.root,
        database,
    )
    new_responses = [
        make_response(2, time_at(7, 5), [item("a", 2)]),
        make_response(3, time_at(8), [item("a", "6")]),
    ]
    report = run_lake(
        make_df(spark, RESPONSE_SCHEMA, new_responses), lake.root, database
    )
    report_columns = ["id", "avg_price", "record_count", "hours_quoted", "latest_price"]
    assert values(report, *report_columns) == [("a", 3.0, 3, 2, 6.0)]

    files_before = data_files(lake.root)
    serving.register_lake(spark, lake, database)
    assert data_files(lake.root) == files_before
    assert values(catalog.run_sql(spark, database, serving.ROWS_PER_PARTITION)) == [
        ("daily_aggregates", "2024-03-01", None, 1),
        ("hourly_aggregates", "2024-03-01", "7", 1),
        ("hourly_aggregates", "2024-03-01", "8", 1),
        ("latest_snapshot", None, None, 1),
        ("silver", "2024-03-01", "07", 2),
        ("silver", "2024-03-01", "08", 1),
    ]


def test_register_table_syncs_partitions_and_new_columns(spark, lake, database):
    table = silver_table(lake.path("it's silver"))

    def refresh_and_read():
        catalog.register_table(spark, database, "silver", table)
        return spark.table(f"{database}.silver")

    table.append(make_silver_df(spark, make_quote("a", time_at(7))))
    assert values(refresh_and_read(), "ingest_hour") == ["07"]
    invalid_hour_rows = (
        make_quote("a", time_at(), ingest_hour=hour) for hour in ("7", "a/b", None)
    )
    table.append(make_silver_df(spark, *invalid_hour_rows))
    assert values(refresh_and_read(), "ingest_hour") == [None, "07", "7", "a/b"]
    table.replace(make_silver_df(spark, make_quote("a", time_at(9))))
    assert values(refresh_and_read(), "ingest_hour") == ["09"]
    table.append(
        make_silver_df(spark, make_quote("a", time_at(10))).withColumn(
            "supply", F.lit(5)
        )
    )
    assert values(refresh_and_read(), "ingest_hour", "supply") == [
        ("09", None),
        ("10", 5),
    ]


def test_catalog_refresh_infers_schema_only_from_changed_silver_partitions(
    spark, lake, database
):
    table = silver_table(lake.silver)
    table.append(make_silver_df(spark, make_quote("a", time_at())))
    refresh_gold(spark, lake.silver, lake.gold)
    serving.register_lake(spark, lake, database)
    changed_partitions = table.replace_partitions(
        make_silver_df(spark, make_quote("b", time_at(24)))
    )
    update_gold(spark, lake.silver, lake.gold, changed_partitions)

    read_parquet = DataFrameReader.parquet
    with patch.object(
        DataFrameReader, "parquet", autospec=True, side_effect=read_parquet
    ) as parquet_spy:
        serving.refresh_catalog(spark, lake, changed_partitions)
    paths_read = [call.args[1] for call in parquet_spy.call_args_list]
    assert paths_read == [f"{lake.silver}/ingest_date=2024-03-02/ingest_hour=00"]
    assert values(catalog.run_sql(spark, database, serving.ROWS_PER_DATE)) == [
        ("2024-03-01", 1, 1, 1, 1),
        ("2024-03-02", 1, 1, 1, 1),
    ]


def test_hidden_partitions_are_dropped_from_catalog_without_deleting_files(
    spark, lake, database
):
    table = silver_table(lake.silver)
    hours = ("07", "a/b", None)
    table.append(
        make_silver_df(
            spark, *(make_quote("old", time_at(0), ingest_hour=hour) for hour in hours)
        )
    )
    catalog.register_table(spark, database, "silver", table)

    table.append(
        make_silver_df(
            spark, *(make_quote("new", time_at(24), ingest_hour=hour) for hour in hours)
        )
    )
    files_before = data_files(table.path)
    for _ in range(2):
        catalog.register_table(
            spark, database, "silver", table, lambda p: p[0] == "2024-03-01"
        )
        visible_rows = values(spark.table(f"{database}.silver"), "id", "ingest_hour")
        assert visible_rows == [("new", None), ("new", "07"), ("new", "a/b")]
    assert data_files(table.path) == files_before


def test_register_table_does_not_replace_non_lake_table(spark, lake, database):
    spark.range(3).write.saveAsTable(f"{database}.silver")
    silver_table(lake.silver).append(make_silver_df(spark, make_quote("a", time_at())))
    with pytest.raises(ValueError, match="not a table of a lake"):
        catalog.register_table(spark, database, "silver", silver_table(lake.silver))
    assert spark.table(f"{database}.silver").count() == 3


def test_sql_binds_parameters_and_preserves_session_state(spark, database):
    assert values(
        catalog.run_sql(spark, database, "SELECT :a AS a", {"a": "'"}), "a"
    ) == ["'"]
    assert spark.catalog.currentDatabase() == "default"

    quotes = make_silver_df(
        spark, make_quote("a", time_at(), 2.0), make_quote("b", time_at(), 3.0)
    )
    statement = "SELECT max_price FROM daily_aggregates WHERE id = :coin"
    assert values(
        serving.query_quotes(quotes, statement, {"coin": "b"}), "max_price"
    ) == [3.0]
    assert not spark.catalog.tableExists("daily_aggregates")


def test_query_quotes_ignores_existing_temp_view_with_same_name(spark):
    session = spark.newSession()
    session.range(7).createTempView("silver")
    quotes = make_silver_df(
        session, make_quote("a", time_at()), make_quote("b", time_at())
    )
    statement = "WITH own AS (SELECT id FROM silver) SELECT id || '{}' FROM own ORDER BY id DESC;"
    assert [row[0] for row in serving.query_quotes(quotes, statement).collect()] == [
        "b{}",
        "a{}",
    ]
    assert session.table("silver").count() == 7
