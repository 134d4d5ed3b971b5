"""Deduplication of quotes and polls.

Both operators are aggregations, so duplicates are combined map-side before the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.columns import evaluate_once
from marketlake.operators.quote_time import stated_time
from marketlake.schemas import RESPONSE_PAYLOAD_SCHEMA, SILVER_SCHEMA


def deduplicate_quotes(quotes: DataFrame) -> DataFrame:
    """Keep the maximum row per coin, currency and reported timestamp, and count its `copies`.

    Timestamps are compared after parsing, regardless of format or partition. Rows without a
    parseable timestamp are duplicates only if every column matches.
    """
    row = F.struct(*SILVER_SCHEMA.names)
    fallback_key = F.when(F.col("instant").isNull(), row).alias("untimed_row")
    return (
        quotes.withColumn("instant", evaluate_once(stated_time()))
        .groupBy("instant", "id", "vs_currency", fallback_key)
        .agg(F.max(row).alias("row"), F.count("*").alias("copies"))
        .select("row.*", "copies")
    )


def deduplicate_polls(responses: DataFrame) -> DataFrame:
    """Return one row per poll, deduplicating responses that differ only in `response_id`.

    `poll_digest` identifies each poll, so downstream comparisons need not read response bodies.
    """
    dedup_key = (
        F.struct(*RESPONSE_PAYLOAD_SCHEMA.names)
        .withField("fetched_at", F.unix_micros("fetched_at"))
        .withField("body", F.sha2("body", 256))
    )
    polls = responses.select(
        *RESPONSE_PAYLOAD_SCHEMA.names,
        F.sha2(F.to_json(dedup_key), 256).alias("poll_digest")
    )
    return polls.dropDuplicates(["poll_digest"])
