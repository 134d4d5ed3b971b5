"""Bronze: JSON envelopes in `ingest_date=D/ingest_hour=H` folders.

A poller's file is one envelope, on any number of lines, and is read whole. A file whose name starts
with `part-` was packed by Spark and has one envelope per line. The readers return one row per
envelope with its text, in the shape of `schemas.BRONZE_FILE`, and `operators.flatten` applies the
envelope schema. Loads and checks thus share one parser. A file of zero bytes gives no row.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.schemas import (
    BRONZE_FILE_SCHEMA,
    DAY_PARTITION,
    ENVELOPE_LOCATION_SCHEMA,
    HOUR_PARTITION,
    STORED_RECEIPT_SCHEMA,
    STRING,
    struct_of,
)
from marketlake.sources import files
from marketlake.sources.files import Partition
from marketlake.sources.table import (
    Table,
    by_partition,
    file_stream,
    empty_dataframe,
    read_folder,
)

# A packed file's name contains the number of the task that wrote it and the ingestion batch ID.
PACKED_FILE_TEMPLATE = "part-%05d-%s.json"

_RAW_TEXT_SCHEMA = struct_of(value=STRING, ingest_date=STRING, ingest_hour=STRING)


def list_hours(spark: SparkSession, root: str) -> list[Partition]:
    """List the `(date, hour)` of every Bronze partition, oldest first."""
    return files.list_partitions(spark, root, HOUR_PARTITION)


def receipt_table(bronze_root: str) -> Table:
    """Return the table of batch ingestion receipts, stored in a sibling directory of Bronze."""
    return Table(
        f"{bronze_root.rstrip('/')}_receipts", STORED_RECEIPT_SCHEMA, DAY_PARTITION
    )


def read_bronze(
    spark: SparkSession, root: str, partitions: Sequence[Partition] | None = None
) -> DataFrame:
    """Read all of Bronze, or only the given `(date, hour)` partitions, skipping missing ones."""
    lines_df = read_folder(
        spark, root, "text", _RAW_TEXT_SCHEMA, HOUR_PARTITION, partitions
    )
    if lines_df is None:
        return empty_dataframe(spark, BRONZE_FILE_SCHEMA)
    wholetext_df = read_folder(
        spark,
        root,
        "text",
        _RAW_TEXT_SCHEMA,
        HOUR_PARTITION,
        partitions,
        wholetext=True,
    )
    return _union_envelopes(lines_df, wholetext_df)


def stream_bronze(
    spark: SparkSession, root: str, max_files: int | None = None
) -> DataFrame:
    """Stream Bronze in arrival order, with at most `max_files` files per micro-batch."""
    scans = (
        file_stream(spark, _RAW_TEXT_SCHEMA, max_files).text(root, wholetext)
        for wholetext in (False, True)
    )
    return _union_envelopes(*scans)


def read_packed(
    spark: SparkSession,
    root: str,
    locations: Sequence[tuple[str, str, str]] | None = None,
) -> DataFrame:
    """Read the `content` and location of each envelope in the packed files.

    `locations` restricts the read to the given `(date, hour, file)` tuples.
    """
    partitions = None if locations is None else [loc[:2] for loc in locations]
    lines_df = read_folder(
        spark, root, "text", _RAW_TEXT_SCHEMA, HOUR_PARTITION, partitions
    )
    if lines_df is None:
        return empty_dataframe(
            spark, struct_of(ENVELOPE_LOCATION_SCHEMA, content=STRING)
        )
    file_name = F.col("_metadata.file_name")
    packed_df = lines_df.filter(
        _is_packed()
        if locations is None
        else file_name.isin([loc[2] for loc in locations])
    )
    # A large file is read in splits, and row order is preserved within each split.
    position = F.struct("_metadata.file_block_start", F.monotonically_increasing_id())
    file_window = Window.partitionBy(*HOUR_PARTITION, "file_name").orderBy("position")
    return (
        packed_df.select(
            *HOUR_PARTITION, file_name, "value", position.alias("position")
        )
        .withColumn("line", F.row_number().over(file_window))
        .select(*ENVELOPE_LOCATION_SCHEMA.names, F.col("value").alias("content"))
    )


def to_json_lines(envelopes: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert `content` to a single-line `value` for the text writer, keeping partition columns.

    Line breaks are replaced with tabs. JSON treats both the same way, inside and outside strings,
    so the meaning and validity of each document are unchanged.
    """
    line = F.replace(
        F.replace("content", F.lit("\n"), F.lit("\t")), F.lit("\r"), F.lit("\t")
    )
    return envelopes.select(line.alias("value"), *HOUR_PARTITION, *extra_columns)


def append_envelopes(envelopes: DataFrame, root: str) -> str:
    """Append each row's `content` to its partition and return the ingestion batch ID.

    Existing files are not modified. Each task writes one file per partition it has rows for, so
    repartition by the partition columns first.
    """
    spark = envelopes.sparkSession
    files.reject_stream_sink(spark, root)
    with files.staging_folder(spark, root) as staging_dir:
        writer = to_json_lines(envelopes).write.option("maxRecordsPerFile", 0)
        writer.partitionBy(*HOUR_PARTITION).text(staging_dir, compression="none")
        return publish_packed(spark, staging_dir, root)


def append_contents(bronze_df: DataFrame, root: str) -> None:
    """Append a table of Bronze files to their partitions, including any malformed JSON."""
    append_envelopes(
        by_partition(bronze_df.select("content", *HOUR_PARTITION), HOUR_PARTITION), root
    )


def publish_packed(spark: SparkSession, staging_dir: str, root: str) -> str:
    """Move staged `to_json_lines` output into Bronze and return a new ingestion batch ID."""
    batch_id = uuid.uuid4().hex
    for path in files.list_paths(spark, staging_dir, "*/*/part-*"):
        partition_dir, _, file_name = path.rpartition("/")
        target = files.join_path(
            root,
            partition_dir,
            PACKED_FILE_TEMPLATE % (int(file_name.split("-")[1]), batch_id),
        )
        files.move(spark, files.join_path(staging_dir, path), target)
    return batch_id


def _is_packed() -> Column:
    """Return a predicate that matches packed files.

    Spark pushes it down to the file listing, so each file is opened by only one scan.
    """
    return F.col("_metadata.file_name").startswith("part-")


def _union_envelopes(lines_df: DataFrame, wholetext_df: DataFrame) -> DataFrame:
    columns = [
        F.col("_metadata.file_path").alias("object_key"),
        *HOUR_PARTITION,
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("content"),
    ]
    packed_df = lines_df.filter(_is_packed())
    single_envelope_df = wholetext_df.filter(~_is_packed())
    return packed_df.select(*columns).union(single_envelope_df.select(*columns))
