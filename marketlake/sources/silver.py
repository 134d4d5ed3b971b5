"""Silver: one typed row per coin and poll, in Parquet partitioned by date and hour."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.time import valid_date
from marketlake.schemas import DATE, HOUR_PARTITION, TIMESTAMP, SILVER_SCHEMA, struct_of
from marketlake.sources.files import (
    Partition,
    join_path,
    list_partitions,
    reject_stream_sink,
)
from marketlake.sources.table import Table


class SilverTable(Table):
    """Silver table that filters out expired rows on every read."""

    def read(
        self, spark: SparkSession, partitions: Sequence[Partition] | None = None
    ) -> DataFrame:
        return _filter_unexpired(super().read(spark, partitions), self.path)

    def stream(self, spark: SparkSession) -> DataFrame:
        return _filter_unexpired(super().stream(spark), self.path)

    def discover(self, spark: SparkSession, merge: bool = False) -> DataFrame:
        return _filter_unexpired(super().discover(spark, merge), self.path)


def silver_table(root: str) -> SilverTable:
    """Return the Silver table at `root`."""
    return SilverTable(root, SILVER_SCHEMA, HOUR_PARTITION)


def read_silver(spark: SparkSession, root: str) -> DataFrame:
    """Read all Silver rows, selecting the `SILVER_SCHEMA` columns present in the stored files."""
    df = silver_table(root).discover(spark)
    return df.select(*(name for name in df.columns if name in SILVER_SCHEMA.names))


def read_silver_partitions(
    spark: SparkSession, root: str, partitions: Sequence[Partition]
) -> DataFrame:
    """Read the given `(date,)` or `(date, hour)` partitions without listing any others."""
    return silver_table(root).read(spark, partitions)


def expire_before(spark: SparkSession, root: str, cutoff: dt.date) -> None:
    """Expire all partitions whose date is invalid or earlier than `cutoff`.

    This only records the cutoff, after which readers and the catalog skip expired partitions.
    File deletion is left to storage lifecycle rules. Those may have already run, so expired
    partitions cannot be restored.
    """
    reject_stream_sink(spark, root)
    if (
        current_cutoff := get_retention_cutoff(spark, root)
    ) and cutoff < current_cutoff:
        raise ValueError(
            f"cannot keep the days from {cutoff}: those before {current_cutoff} expired"
        )
    entry_sql = "SELECT current_timestamp() AS recorded_at, :date AS first_kept"
    _retention_log(root).append(spark.sql(entry_sql, {"date": cutoff}))


def get_retention_cutoff(spark: SparkSession, root: str) -> dt.date | None:
    """Return the earliest retained date, or None if no cutoff has been recorded."""
    log = _retention_log(root)
    entries = list_partitions(spark, log.path, log.partition_by)
    return parse_partition_date(*max(entries)) if entries else None


def parse_partition_date(value: str | None) -> dt.date | None:
    """Parse an `ingest_date` partition value strictly as yyyy-MM-dd, returning None if invalid."""
    try:
        date = dt.date.fromisoformat(value or "")
    except ValueError:
        return None
    return date if date.isoformat() == value else None


def is_expired(value: str | None, cutoff: dt.date) -> bool:
    """Return whether an `ingest_date` partition value is invalid or earlier than `cutoff`."""
    date = parse_partition_date(value)
    return date is None or date < cutoff


def _filter_unexpired(df: DataFrame, root: str) -> DataFrame:
    cutoff = get_retention_cutoff(df.sparkSession, root)
    return df.filter(valid_date(F.col("ingest_date")) >= cutoff) if cutoff else df


def _retention_log(root: str) -> Table:
    schema = struct_of(recorded_at=TIMESTAMP, first_kept=DATE)
    return Table(join_path(root, "_state", "retention"), schema, ("first_kept",))
