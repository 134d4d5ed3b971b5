"""Helpers for joining a large table with skewed join keys to one with few rows per key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.sources.scratch import materialize_with_metrics

MAX_BROADCAST_SETTING = "spark.marketlake.maxBroadcastBytes"
_DEFAULT_MAX_BROADCAST = 64 * 2**20


def prepare_join_side(df: DataFrame) -> DataFrame:
    """Materialize the smaller side of a join and choose a join strategy based on its size.

    A small table is broadcast, so the other side is not shuffled. Otherwise, a sort-merge join
    reads both sides directly from shuffles. That is the only plan shape in which adaptive query
    execution (AQE) can split a skewed key across tasks; it cannot when a side comes directly from
    an aggregation.
    """
    max_bytes = int(
        df.sparkSession.conf.get(MAX_BROADCAST_SETTING, str(_DEFAULT_MAX_BROADCAST))
    )
    materialized, metrics = materialize_with_metrics(
        df, bytes=F.sum(F.octet_length(F.to_json(F.struct("*"))))
    )
    return (
        F.broadcast(materialized)
        if (metrics["bytes"] or 0) <= max_bytes
        else materialized.hint("merge")
    )
