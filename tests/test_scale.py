"""Tests for job scalability: pruning, filter and limit pushdown, and skew handling."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from marketlake.operators import (
    aggregates,
    feed_checks,
    listings,
    snapshots,
    trends,
    watchlists,
)
from marketlake.operators.envelopes import pack_envelopes
from marketlake.operators.flatten import flatten_quotes
from marketlake.operators.joins import MAX_BROADCAST_SETTING, prepare_join_side
from marketlake.operators.series import hourly_closes
from marketlake.plans.ingestion import load_delay_tradeoff, plan_hourly_loads
from marketlake.session import run_concurrently, sql_settings, apply_default_config
from marketlake.sources.datasets import read_table
from marketlake.sources.scratch import shared_folder
from marketlake.sources.table import store
from tests.support.compare import assert_same_rows
from tests.support.rows import data_files


@pytest.fixture
def table(spark, odd_dir):
    return lambda name: read_table(spark, odd_dir, name)


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def columns_read(plan):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return {
        field.partition(":")[0] for schema in schemas for field in schema.split(",")
    }


def make_skewed_df(spark):
    """Return 60,000 rows in 12 partitions, with about a third of the rows on key 0."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 40)
    return spark.range(0, 60_000, 1, 12).select(
        key.alias("key"), F.xxhash64("id").alias("payload")
    )


def test_flatten_applies_schema_once_without_shuffle(table, plan_of):
    plan = plan_of(flatten_quotes(table("bronze_files")))
    assert (plan.count("StructField(data,ArrayType"), count_shuffles(plan)) == (1, 0)


def test_hourly_aggregates_use_column_pruning_and_partial_aggregation(table, plan_of):
    plan = plan_of(aggregates.hourly_aggregates(table("silver_quotes")))
    assert columns_read(plan) == set(aggregates.HOURLY_INPUT_COLUMNS)
    assert count_shuffles(plan) == 1
    assert "partial_sum" in plan


def test_price_filters_are_pushed_down_to_scan(table, plan_of):
    plan = plan_of(hourly_closes(table("silver_quotes")))
    assert "GreaterThan(current_price,0.0)" in plan
    assert len(columns_read(plan)) == 6


@pytest.mark.parametrize("query", [plan_hourly_loads, load_delay_tradeoff])
def test_load_planning_prunes_content_column(spark, odd_dir, plan_of, query):
    assert "content" not in columns_read(plan_of(query(spark, odd_dir)))


def test_pack_envelopes_shuffles_once(table, plan_of):
    assert count_shuffles(plan_of(pack_envelopes(table("silver_quotes")))) == 1


def test_stated_change_check_drops_window_inputs_before_shuffle(table, plan_of):
    result = feed_checks.check_stated_changes(table("silver_quotes"))
    shuffle_inputs = re.findall(
        r"^\(\d+\) Exchange\nInput \[(\d+)\]: (.*)", plan_of(result), re.MULTILINE
    )
    assert [
        column_count for column_count, columns in shuffle_inputs if "stated#" in columns
    ] == ["8"]


def test_lookbacks_before_first_price_are_filtered_without_extra_scan(table, plan_of):
    result = feed_checks.check_stated_changes(table("silver_quotes"))
    result.collect()
    plan = plan_of(result, "simple")
    assert re.search(r"Filter .*at#\d+ >= Subquery", plan)
    assert "ReusedExchange" in plan


@pytest.mark.parametrize(
    ("operator", "source"),
    [
        (snapshots.latest_snapshot, "silver_quotes"),
        (snapshots.recent_quotes, "silver_quotes"),
        (trends.top_movers, "silver_quotes"),
        (listings.page_by_market_cap, "market_listings"),
        (listings.market_dominance, "market_listings"),
    ],
)
def test_rankings_apply_group_limit_before_shuffle(table, plan_of, operator, source):
    assert re.search(
        r"WindowGroupLimit .* Partial", plan_of(operator(table(source)), "simple")
    )


def test_lookup_is_broadcast_only_within_size_threshold(spark, table, plan_of):
    broadcast_result = watchlists.select_tracked(
        table("market_listings"), table("watchlists")
    )
    assert "BroadcastHashJoin" in plan_of(broadcast_result)
    with sql_settings(spark, {MAX_BROADCAST_SETTING: "100"}):
        shuffle_result = watchlists.select_tracked(
            table("market_listings"), table("watchlists")
        )
    assert "Broadcast" not in plan_of(shuffle_result)
    assert_same_rows(shuffle_result, broadcast_result)


def test_skew_join_is_used_when_lookup_is_too_large_to_broadcast(spark, plan_of):
    small_data_settings = {
        MAX_BROADCAST_SETTING: "0",
        "spark.sql.shuffle.partitions": "20",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    }
    with sql_settings(spark, small_data_settings):
        df = make_skewed_df(spark)
        joined = df.join(prepare_join_side(df.groupBy("key").count()), "key")
        assert len(joined.collect()) == 60_000
        assert "skew=true" in plan_of(joined)


def test_only_skewed_partition_is_written_by_multiple_tasks(spark, lake):
    small_data_settings = {
        "spark.sql.shuffle.partitions": "200",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    }
    with sql_settings(spark, small_data_settings):
        store(make_skewed_df(spark), lake.silver, ("key",))
    partition_dirs = [path.partition("/")[0] for path in data_files(lake.silver)]
    assert partition_dirs.count("key=0") > 2
    assert len(partition_dirs) - partition_dirs.count("key=0") == 39


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(settings):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=settings, sparkContext=context)

    assert (
        shared_folder(make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"}))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_cluster_session({}))


def test_default_config_preserves_session_overrides(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", "8m")
    assert (
        apply_default_config(session).conf.get("spark.sql.files.openCostInBytes")
        == "8m"
    )


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]
