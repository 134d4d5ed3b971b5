"""Streams that deduplicate polls and detect poller outages from captured responses.

Responses can arrive arbitrarily late, so no watermark could safely evict state. Both streams use
their output table as state instead, and read only the partitions that a micro-batch can affect.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlake.functions.time import hour_partition, shift_timestamp, utc_date
from marketlake.operators.deduplication import deduplicate_polls
from marketlake.operators.polls import OUTAGE_GAP, failure_bursts, merge_outages
from marketlake.schemas import (
    RESPONSE_PAYLOAD_SCHEMA,
    HOUR_PARTITION,
    TIMESTAMP,
    LONG,
    STRING,
    struct_of,
)
from marketlake.sources.files import list_partitions
from marketlake.sources.table import Table
from marketlake.streaming.runner import StreamConfig

_STORED_POLL_SCHEMA = struct_of(
    RESPONSE_PAYLOAD_SCHEMA, poll_digest=STRING, ingest_date=STRING, ingest_hour=STRING
)
_OUTAGE_SCHEMA = struct_of(
    watchlist_id=LONG,
    first_failure=TIMESTAMP,
    last_failure=TIMESTAMP,
    failure_count=LONG,
    rate_limited=LONG,
    end_date=STRING,
)


def poll_table(root: str) -> Table:
    """Return the table of deduplicated polls and response bodies, partitioned by fetch hour."""
    return Table(root, _STORED_POLL_SCHEMA, HOUR_PARTITION)


def outage_table(root: str) -> Table:
    """Return the table with one row per outage, partitioned by the date of its last failure."""
    return Table(root, _OUTAGE_SCHEMA, ("end_date",))


def start_distinct_poll_stream(
    responses: DataFrame, table_root: str, run: StreamConfig
) -> StreamingQuery:
    """Stream polls into a table, deduplicating across micro-batches with no time limit."""
    return run.start(
        responses.writeStream.foreachBatch(
            lambda batch_df, _: append_new_polls(batch_df, table_root)
        )
    )


def append_new_polls(responses: DataFrame, table_root: str) -> None:
    """Append polls that are not yet in the table. The anti join makes retries idempotent."""
    table = poll_table(table_root)
    partition_columns = hour_partition("fetched_at")
    affected_hours = responses.select(*partition_columns.values()).distinct().collect()
    existing_digests = table.read(responses.sparkSession, affected_hours).select(
        "poll_digest"
    )
    new_polls = deduplicate_polls(responses).join(
        existing_digests, "poll_digest", "left_anti"
    )
    table.append(new_polls.withColumns(partition_columns))


def start_outage_stream(
    responses: DataFrame,
    table_root: str,
    run: StreamConfig,
    gap: timedelta = OUTAGE_GAP,
) -> StreamingQuery:
    """Start a stream that sessionizes each poller's failures at most `gap` apart into outages."""
    statuses = responses.select("watchlist_id", "fetched_at", "http_status")
    staging_path = run.state_path("outage_draft")
    return run.start(
        statuses.writeStream.foreachBatch(
            lambda batch_df, batch_id: update_outages(
                batch_df, batch_id, table_root, staging_path, gap
            )
        )
    )


def update_outages(
    responses: DataFrame,
    batch_id: int,
    table_root: str,
    staging_path: str,
    gap: timedelta = OUTAGE_GAP,
) -> None:
    """Merge a micro-batch's failures into the table, combining outages bridged by a late failure.

    To avoid double counting, the merged partitions are first staged under the batch ID. If a
    retried batch finds its staged output complete, it republishes it without merging again.
    """
    spark = responses.sparkSession
    table = outage_table(table_root)
    bursts = failure_bursts(responses, gap)
    first_date = bursts.agg(
        utc_date(shift_timestamp(F.min("first_failure"), -gap))
    ).first()[0]
    if first_date is None:
        return
    existing_partitions = list_partitions(spark, table_root, table.partition_by)
    affected_partitions = [
        values for values in existing_partitions if values[0] >= first_date.isoformat()
    ]

    staging_table = Table(
        staging_path, struct_of(_OUTAGE_SCHEMA, batch_id=LONG), ("batch_id",)
    )
    is_staged = list_partitions(spark, staging_path, staging_table.partition_by) == [
        (str(batch_id),)
    ]
    if not (is_staged and staging_table.is_complete(spark)):
        intervals = (
            table.read(spark, affected_partitions).drop("end_date").unionByName(bursts)
        )
        partition_columns = {
            "end_date": utc_date("last_failure").cast("string"),
            "batch_id": F.lit(batch_id),
        }
        staging_table.replace(
            merge_outages(intervals, gap).withColumns(partition_columns)
        )
    table.rewrite(staging_table.read(spark).drop("batch_id"), affected_partitions)
