"""Differences between two versions of the hourly Gold table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.operators.aggregates import QUOTE_INPUT_COLUMNS, hourly_aggregates
from marketlake.operators.flatten import flatten_quotes
from marketlake.operators.joins import prepare_join_side
from marketlake.schemas import METRICS_SCHEMA, HOUR_PARTITION, HOURLY_KEY_SCHEMA


def compare_hourly(
    before: DataFrame, after: DataFrame, tolerance: float = 1e-9
) -> DataFrame:
    """Return differing rows with their key, `fate` (changed, added or removed) and old and new metrics.

    Metrics are compared with a relative `tolerance` because floating-point sums depend on order.
    """

    def nest_metrics(df: DataFrame, alias: str) -> DataFrame:
        return df.select(
            *HOURLY_KEY_SCHEMA.names, F.struct(*METRICS_SCHEMA.names).alias(alias)
        )

    def metric_matches(name: str) -> Column:
        old = F.col("before")[name]
        new = F.col("after")[name]
        is_close = F.abs(F.try_divide(old, new) - 1) <= tolerance
        return old.eqNullSafe(new) | F.coalesce(is_close, F.lit(False))

    change_type = (
        F.when(F.col("before").isNull(), "added")
        .when(F.col("after").isNull(), "removed")
        .when(F.least(*map(metric_matches, METRICS_SCHEMA.names)), "unchanged")
        .otherwise("changed")
    )
    metrics = [
        F.col(version)[name].alias(f"{prefix}_{name}")
        for version, prefix in (("before", "old"), ("after", "new"))
        for name in METRICS_SCHEMA.names
    ]
    return (
        nest_metrics(before, "before")
        .join(nest_metrics(after, "after"), HOURLY_KEY_SCHEMA.names, "full")
        .select(*HOURLY_KEY_SCHEMA.names, change_type.alias("fate"), *metrics)
        .filter(F.col("fate") != "unchanged")
    )


def preview_load(silver: DataFrame, files: DataFrame) -> DataFrame:
    """Dry-run a load of Bronze `files` and return the changes it would make to the hourly table.

    A load overwrites whole partitions, so removed rows indicate files missing from a Bronze hour.
    """
    affected_partitions = prepare_join_side(
        flatten_quotes(files, ["id"]).select(*HOUR_PARTITION).distinct()
    )
    incoming = flatten_quotes(files, QUOTE_INPUT_COLUMNS)
    before = silver.join(affected_partitions, "ingest_date", "left_semi").select(
        *incoming.columns
    )
    after = before.join(
        affected_partitions, list(HOUR_PARTITION), "left_anti"
    ).unionByName(incoming)
    return compare_hourly(hourly_aggregates(before), hourly_aggregates(after))
