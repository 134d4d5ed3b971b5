"""Jobs for Bronze ingestion, validation and quote lineage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.operators.bronze_checks import with_verdict
from marketlake.operators.envelopes import (
    DEFAULT_SETTINGS,
    EnvelopeSettings,
    build_envelopes,
    pack_envelopes,
    with_receipt,
)
from marketlake.operators.lineage import trace_quotes
from marketlake.schemas import (
    DAY_PARTITION,
    ENVELOPE_LOCATION_SCHEMA,
    HOUR_PARTITION,
    RECEIPT_SCHEMA,
    STORED_RECEIPT_SCHEMA,
)
from marketlake.sources.bronze import (
    PACKED_FILE_TEMPLATE,
    append_envelopes,
    read_packed,
    receipt_table,
)
from marketlake.sources.files import partition_values
from marketlake.sources.scratch import materialize, materialize_with_metrics
from marketlake.sources.table import by_partition, store


def land_responses(
    responses: DataFrame,
    bronze_root: str,
    settings: EnvelopeSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Append an envelope to Bronze for each successful JSON response, and return the receipts.

    Receipts are also written alongside Bronze, after the envelopes, with each envelope's file and
    line. Bronze is append-only and this job is not idempotent: a response ingested twice is stored
    under two keys. Use `streaming.layers.start_bronze_stream` for exactly-once ingestion.
    """
    partitioned = (
        by_partition(build_envelopes(responses, settings), HOUR_PARTITION)
        .withColumn("task", F.spark_partition_id())
        .withColumn("position", F.monotonically_increasing_id())
    )
    # Checkpoint to keep each envelope's task assignment and write order stable.
    envelopes, metrics = materialize_with_metrics(
        partitioned, dates=F.collect_set("ingest_date")
    )
    sorted_envelopes = envelopes.sortWithinPartitions(*HOUR_PARTITION, "position")
    write_id = append_envelopes(sorted_envelopes, bronze_root)

    file_window = Window.partitionBy(*HOUR_PARTITION, "task").orderBy("position")
    locations = (
        envelopes.drop("content")
        .withColumn(
            "file_name", F.format_string(PACKED_FILE_TEMPLATE, "task", F.lit(write_id))
        )
        .withColumn("line", F.row_number().over(file_window))
    )
    table = receipt_table(bronze_root)
    existing_receipts = table.read(
        responses.sparkSession, [(date,) for date in metrics["dates"]]
    )
    receipts = materialize(
        with_receipt(locations, existing_receipts, settings).select(
            *STORED_RECEIPT_SCHEMA.names
        )
    )
    table.append(receipts)
    return receipts.select(*RECEIPT_SCHEMA.names)


def read_envelopes(
    spark: SparkSession, bronze_root: str, keys: Sequence[str]
) -> DataFrame:
    """Look up the `content` of each known `object_key`, reading only the matching files."""
    days = {partition_values(key)[-3:-2] for key in keys} - {()}
    receipts = receipt_table(bronze_root).read(spark, list(days))
    receipts = receipts.filter(F.col("object_key").isin(list(keys)))
    files = receipts.select(*HOUR_PARTITION, "file_name").distinct().collect()
    matched = receipts.join(
        read_packed(spark, bronze_root, files), ENVELOPE_LOCATION_SCHEMA.names
    )
    return matched.select("object_key", *ENVELOPE_LOCATION_SCHEMA.names, "content")


def quote_lineage(spark: SparkSession, bronze_root: str) -> DataFrame:
    """Return every ingested quote with its receipt, source response and poller."""
    return trace_quotes(
        receipt_table(bronze_root).read(spark), read_packed(spark, bronze_root)
    )


def restore_bronze(silver: DataFrame, bronze_root: str) -> DataFrame:
    """Write envelopes that flatten to exactly the rows of `silver` and return each poll's coins."""
    envelopes = materialize(pack_envelopes(silver))
    append_envelopes(envelopes, bronze_root)
    return envelopes.drop("content")


def quarantine_files(files: DataFrame, quarantine_root: str) -> DataFrame:
    """Validate Bronze files and copy those yielding no Silver rows to quarantine, with the reason.

    Returns the validation results. Files are parsed once, and only rejected content is retained.
    """
    is_rejected = F.col("verdict") != "ok"
    validated = materialize(
        with_verdict(files).withColumn("content", F.when(is_rejected, F.col("content")))
    )
    metadata_cols = ["object_key", *HOUR_PARTITION, "verdict"]
    store(
        validated.filter(is_rejected).select(*metadata_cols, "content"),
        quarantine_root,
        DAY_PARTITION,
    )
    return validated.select(*metadata_cols, "element_count", "quote_count")
