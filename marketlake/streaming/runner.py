"""Shared streaming utilities: query lifecycle, non-expiring aggregation state and replay."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from marketlake.sources.files import join_path, list_partitions, move
from marketlake.sources.scratch import materialize_with_metrics
from marketlake.sources.table import by_partition, file_stream
from marketlake.sources.versioned import PART, Manifest, VersionedTable

# Number of splits per replayed batch, so that even a small batch is read in parallel.
_NUM_SPLITS = 8


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint location and trigger interval for a streaming query.

    With an `interval` such as "5 minutes", the query runs until stopped. Without one, it processes
    the available data and terminates. In both modes, restarting with the same `checkpoint` resumes.
    """

    checkpoint: str
    interval: str | None = None

    def start(
        self, writer: DataStreamWriter, path: str | None = None
    ) -> StreamingQuery:
        """Start `writer` with this trigger and checkpoint. File sinks require an output `path`."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.trigger(**trigger)
            .option("checkpointLocation", self.checkpoint)
            .start(path)
        )

    def state_path(self, name: str) -> str:
        """Return a state table path under the checkpoint, since batch IDs are scoped to it."""
        return join_path(self.checkpoint, "tables", name)


def await_streams(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all `queries` to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()


def merge_partial_aggregates(
    partials: DataFrame,
    batch_id: int,
    path: str,
    merge_fn: Callable[[DataFrame], DataFrame],
    partition_key: Column,
) -> tuple[VersionedTable, Manifest]:
    """Merge a micro-batch's partial aggregates into a state table; return it with its manifest.

    This replaces Spark's aggregation state when data can arrive arbitrarily late. The table has one
    partition per `partition_key` value, such as an hour, however many batches contributed to it.
    Only affected partitions are read and rewritten. The manifest lists them in `changed` and
    records the batch ID, so a batch retried after a failure is not double counted.
    """
    spark = partials.sparkSession
    state_table = VersionedTable(path, partials.schema)
    if (manifest := state_table.manifest(spark)).batch_id == batch_id:
        return state_table, manifest
    if manifest.batch_id != (batch_id - 1 if batch_id else None):
        raise ValueError(
            f"{path} does not hold the totals of the batches before {batch_id}"
        )
    partials, metrics = materialize_with_metrics(
        partials, parts=F.collect_set(partition_key)
    )
    merged_df = merge_fn(
        state_table.read(spark, metrics["parts"]).unionByName(partials)
    )
    rebalanced_df = by_partition(merged_df.withColumn(PART, partition_key), [PART])
    return state_table, state_table.publish(
        rebalanced_df, metrics["parts"], batch_id=batch_id
    )


def replay_in_order(
    df: DataFrame,
    period: Column,
    work_dir: str,
    start_query: Callable[[DataFrame], StreamingQuery],
) -> None:
    """Replay `df` as a stream, one micro-batch per integer `period` value, in ascending order.

    Table rows are unordered, so they are first staged by period in an unused `work_dir`.
    `start_query` must use a processing-time trigger. A single query run handles all batches,
    because a restart would restore only the minimum watermark and lose the per-input ones.
    """
    staging_dir = join_path(work_dir, "waiting")
    source_dir = join_path(work_dir, "inbox")
    spark = df.sparkSession
    batched_df = df.withColumn("period", period)
    salted_df = batched_df.withColumn(
        "share", F.pmod(F.xxhash64(*df.columns), F.lit(_NUM_SPLITS))
    )
    writer = by_partition(salted_df, ["period", "share"]).drop("share").write
    writer.partitionBy("period").parquet(staging_dir)
    period_ids = sorted(
        int(value) for (value,) in list_partitions(spark, staging_dir, ["period"])
    )
    query = None
    try:
        for period_id in period_ids:
            move(
                spark,
                *(
                    join_path(root, f"period={period_id}")
                    for root in (staging_dir, source_dir)
                ),
            )
            if query is None:
                query = start_query(
                    file_stream(spark, batched_df.schema)
                    .parquet(source_dir)
                    .drop("period")
                )
            query.processAllAvailable()
    finally:
        if query is not None:
            query.stop()
