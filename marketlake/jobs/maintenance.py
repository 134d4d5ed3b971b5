"""Silver maintenance jobs: retention, compaction, repartitioning, deduplication and validation."""

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.columns import if_positive_finite
from marketlake.jobs.gold import refresh_gold
from marketlake.operators.deduplication import deduplicate_quotes
from marketlake.operators.quote_time import filed_time, reassign_quote_partitions
from marketlake.operators.silver_checks import count_rule_failures, find_invalid_rows
from marketlake.schemas import DAY_PARTITION, HOUR_PARTITION
from marketlake.session import sql_settings
from marketlake.sources.files import (
    has_files,
    list_partitions,
    partition_path,
    require_disjoint_paths,
    stored_bytes,
)
from marketlake.sources.scratch import materialize
from marketlake.sources.silver import (
    expire_before,
    is_expired,
    parse_partition_date,
    read_silver_partitions,
    silver_table,
)
from marketlake.sources.table import by_partition, store

TARGET_FILE_BYTES = 256 * 2**20


class IncompleteCopyError(RuntimeError):
    """Raised when the row count of a Silver copy does not match its source."""


def apply_retention(
    spark: SparkSession, silver_root: str, gold_root: str, keep_days: int = 7
) -> list[str]:
    """Retain the last `keep_days` calendar days of Silver and refresh Gold.

    The retention window ends at the latest valid date with rows, not the current date. Partitions
    without a valid date also expire. No Silver file is rewritten or deleted: see `expire_before`.
    Returns the expired partition paths, which are now safe to delete. Extending the window past
    an earlier call's cutoff raises an error.
    """
    if keep_days < 1:
        raise ValueError("keep_days must be at least 1")
    days = list_partitions(spark, silver_root, DAY_PARTITION)
    valid_days = sorted(
        (day for day in days if parse_partition_date(*day)), reverse=True
    )
    nonempty_days = (
        d
        for d in valid_days
        if not read_silver_partitions(spark, silver_root, [d]).isEmpty()
    )
    max_date = parse_partition_date(*next(nonempty_days, (None,)))
    cutoff = (
        max_date - dt.timedelta(days=keep_days - 1) if max_date else dt.date(1970, 1, 1)
    )
    expire_before(spark, silver_root, cutoff)
    refresh_gold(spark, silver_root, gold_root)
    expired_days = (day for day in days if is_expired(*day, cutoff))
    return [partition_path(silver_root, DAY_PARTITION, day) for day in expired_days]


def compact_silver(
    spark: SparkSession,
    silver_root: str,
    target_root: str,
    file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Write a compacted copy of Silver, partitioned by day, with files of about `file_bytes`.

    Validates each day's row count against the source and returns a daily summary of the copy.
    Files are sorted by coin to improve compression and let coin filters skip row groups.
    """
    require_disjoint_paths(spark, silver_root, target_root)
    silver = silver_table(silver_root).discover(spark, merge=True)
    expected = dict(silver.groupBy("ingest_date").count().collect())
    rows_per_file = (
        sum(expected.values()) * file_bytes // max(stored_bytes(spark, silver_root), 1)
    )

    sorted_df = by_partition(silver, DAY_PARTITION).sortWithinPartitions(
        "ingest_date", "id"
    )
    writer = sorted_df.write.partitionBy(*DAY_PARTITION).options(
        maxRecordsPerFile=max(rows_per_file, 1), partitionOverwriteMode="static"
    )
    with sql_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": str(file_bytes)}
    ):
        writer.mode("overwrite").parquet(target_root)

    summary = materialize(
        _summarise_days(spark.read.schema(silver.schema).parquet(target_root))
    )
    actual = dict(summary.select("ingest_date", "row_count").collect())
    if mismatches := [
        day for day in expected | actual if expected.get(day) != actual.get(day)
    ]:
        raise IncompleteCopyError(f"row counts differ from the source on {mismatches}")
    return summary


def write_deduplicated(silver: DataFrame, target_root: str) -> DataFrame:
    """Write and return a copy of Silver deduplicated by coin, currency and poll time.

    Partition paths cannot distinguish empty strings from nulls, so the date and hour are also
    stored as data columns.
    """
    deduplicated_df = deduplicate_quotes(silver)
    output_df = deduplicated_df.withColumns(
        {f"{name}_text": F.col(name) for name in HOUR_PARTITION}
    )
    stored_df = store(output_df, target_root, HOUR_PARTITION)
    restored_df = stored_df.withColumns(
        {name: F.col(f"{name}_text") for name in HOUR_PARTITION}
    )
    return restored_df.select(*deduplicated_df.columns)


def repartition_by_event_time(
    spark: SparkSession, silver_root: str, target_root: str
) -> DataFrame:
    """Write a copy of Silver partitioned by each quote's event time.

    Rows without a timestamp go to the `<target_root>_quarantine` table. Returns the union of both
    tables after validating its row count against the source. A rerun overwrites both tables.
    """
    quarantine_root = f"{target_root.rstrip('/')}_quarantine"
    for root in (target_root, quarantine_root):
        require_disjoint_paths(spark, silver_root, root)
    silver = silver_table(silver_root).discover(spark, merge=True)
    observation = Observation()
    has_time = F.col("ingest_date").isNotNull()
    reassigned_df = reassign_quote_partitions(
        silver.observe(observation, F.count("*").alias("rows"))
    )
    target_df = store(reassigned_df.filter(has_time), target_root, HOUR_PARTITION)
    # Every row in a valid partition gets a timestamp, so only invalid partitions are rescanned.
    quarantine_df = reassign_quote_partitions(
        silver.filter(filed_time().isNull())
    ).filter(~has_time)
    combined_df = target_df.union(
        store(quarantine_df.hint("rebalance"), quarantine_root)
    )
    actual = combined_df.count()
    # The observed count is lost if the copy is empty and can be inflated by task retries, so
    # fall back to counting the source unless it matches.
    counts_match = has_files(spark, target_root) and actual == observation.get["rows"]
    if not counts_match and actual != (expected := silver.count()):
        raise IncompleteCopyError(
            f"{actual} rows were written, and the source has {expected}"
        )
    return combined_df


def check_values(silver: DataFrame, quarantine_root: str) -> DataFrame:
    """Copy invalid rows to a quarantine table and return failure counts by day and rule."""
    store(find_invalid_rows(silver), quarantine_root, DAY_PARTITION)
    return count_rule_failures(silver)


def _summarise_days(df: DataFrame) -> DataFrame:
    file_path = F.col("_metadata.file_path").alias("file")
    return (
        df.groupBy("ingest_date", "ingest_hour", "id", file_path)
        .agg(
            F.count("*").alias("rows"),
            F.sum(if_positive_finite("current_price")).alias("prices"),
        )
        .groupBy("ingest_date")
        .agg(
            F.sum("rows").alias("row_count"),
            F.count_distinct(F.nullif("ingest_hour", F.lit(""))).alias("hour_count"),
            F.count_distinct(F.nullif("id", F.lit(""))).alias("coin_count"),
            F.sum("prices").alias("price_sum"),
            F.count_distinct("file").alias("file_count"),
        )
    )
