"""Streams that incrementally update Bronze, Silver and Gold. Each reads every new row once.

The Bronze and Silver streams use Spark's file sink, whose metadata log commits each micro-batch
exactly once. A sink directory is owned by its stream: batch jobs can read it but refuse to write.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlake.jobs.gold import upsert_snapshot
from marketlake.jobs.serving import refresh_catalog
from marketlake.operators import aggregates
from marketlake.operators.envelopes import (
    DEFAULT_SETTINGS,
    EnvelopeSettings,
    build_envelopes,
)
from marketlake.operators.flatten import flatten_quotes
from marketlake.schemas import HOUR_PARTITION
from marketlake.session import run_concurrently
from marketlake.sources.bronze import to_json_lines, stream_bronze
from marketlake.sources.files import Partition, reject_batch_output
from marketlake.sources.gold import daily_table, hourly_table
from marketlake.sources.layout import Lake
from marketlake.sources.silver import silver_table
from marketlake.sources.table import by_partition
from marketlake.streaming.runner import StreamConfig, merge_partial_aggregates


def start_bronze_stream(
    responses: DataFrame,
    bronze_root: str,
    run: StreamConfig,
    settings: EnvelopeSettings = DEFAULT_SETTINGS,
) -> StreamingQuery:
    """Stream responses into Bronze, partitioned by `fetched_at` hour regardless of lateness."""
    reject_batch_output(responses.sparkSession, bronze_root)
    lines = by_partition(
        to_json_lines(build_envelopes(responses, settings)), HOUR_PARTITION
    )
    return run.start(
        lines.writeStream.format("text").partitionBy(*HOUR_PARTITION), bronze_root
    )


def start_silver_stream(
    bronze_df: DataFrame, silver_root: str, run: StreamConfig
) -> StreamingQuery:
    """Flatten a Bronze stream into Silver, appending late data to its original hour partition."""
    reject_batch_output(bronze_df.sparkSession, silver_root)
    writer = by_partition(flatten_quotes(bronze_df), HOUR_PARTITION).writeStream.format(
        "parquet"
    )
    return run.start(writer.partitionBy(*HOUR_PARTITION), silver_root)


def start_snapshot_stream(
    quotes: DataFrame, gold_root: str, run: StreamConfig
) -> StreamingQuery:
    """Upsert a stream of Silver rows into the latest snapshot. Rows may arrive out of order."""
    return run.start(
        quotes.writeStream.foreachBatch(
            lambda batch_df, _: upsert_snapshot(batch_df, gold_root)
        )
    )


def start_gold_stream(
    quotes: DataFrame,
    gold_root: str,
    run: StreamConfig,
    after_batch: Callable[[list[Partition]], None] | None = None,
) -> StreamingQuery:
    """Update all three Gold tables to match a full refresh over the Silver rows streamed so far.

    `after_batch` is called with the hour partitions affected by each micro-batch.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_hours = add_to_gold(
            batch_df, batch_id, gold_root, run.state_path("totals_by_hour")
        )
        if after_batch:
            after_batch(affected_hours)

    return run.start(quotes.writeStream.foreachBatch(process_batch))


def add_to_gold(
    batch_df: DataFrame, batch_id: int, gold_root: str, state_path: str
) -> list[Partition]:
    """Merge a micro-batch into Gold and return the affected hours. Idempotent on retry."""
    spark = batch_df.sparkSession
    # The hour is last in the key and contains no underscore. An unparseable hour becomes "".
    partition_key = F.concat(
        "ingest_date", F.lit("_"), F.nvl(F.col("ingest_hour").cast("string"), F.lit(""))
    )
    partials = aggregates.hour_totals(batch_df)
    state_table, manifest = merge_partial_aggregates(
        partials, batch_id, state_path, aggregates.merge_hour_totals, partition_key
    )
    affected_hours = [tuple(key.rsplit("_", 1)) for key in manifest.changed]
    affected_dates = {date for date, _ in affected_hours}
    hourly_input = state_table.read(spark, manifest.changed)
    daily_input = state_table.read(
        spark,
        [key for key in manifest.slots if key.rsplit("_", 1)[0] in affected_dates],
    )
    run_concurrently(
        spark,
        lambda: hourly_table(gold_root).replace_partitions(
            aggregates.hourly_from_totals(hourly_input)
        ),
        lambda: daily_table(gold_root).replace_partitions(
            aggregates.daily_from_totals(daily_input)
        ),
        lambda: upsert_snapshot(batch_df, gold_root),
    )
    return affected_hours


def start_lake_streams(
    spark: SparkSession,
    lake: Lake,
    interval: str | None = None,
    max_files: int | None = None,
) -> list[StreamingQuery]:
    """Start the lake's Bronze-to-Silver and Silver-to-Gold streams.

    If the lake is registered, each micro-batch also refreshes the affected catalog entries.
    """
    bronze_df = stream_bronze(spark, lake.bronze, max_files)
    silver_query = start_silver_stream(
        bronze_df, lake.silver, StreamConfig(lake.checkpoint("silver"), interval)
    )
    if interval is None:
        silver_query.awaitTermination()
    quotes = silver_table(lake.silver).stream(spark)
    gold_config = StreamConfig(lake.checkpoint("gold"), interval)
    refresh = partial(refresh_catalog, spark, lake)
    return [silver_query, start_gold_stream(quotes, lake.gold, gold_config, refresh)]
