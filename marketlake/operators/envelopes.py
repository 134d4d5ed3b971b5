"""Build Bronze envelopes from captured responses or flattened quotes."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.columns import evaluate_once
from marketlake.functions.documents import is_json
from marketlake.functions.time import hour_partition, format_iso_timestamp
from marketlake.schemas import (
    HOUR_PARTITION,
    POLL_SCHEMA,
    QUOTE_SCHEMA,
    SILVER_SCHEMA,
    envelope_schema,
)
from marketlake.sources.layout import BRONZE_PREFIX

# A quote takes over 320 bytes of JSON, and no Spark value can exceed 2 GiB.
MAX_POLL_ROWS = 2**31 // 320
_KEEP_NULLS = {"ignoreNullFields": "false"}


@dataclass(frozen=True)
class EnvelopeSettings:
    """Provider metadata and object key prefix used for every envelope."""

    source: str = "quotefeed"
    base_url: str = "https://quotes.invalid/coins/markets"
    endpoint: str = "coins/markets"
    key_prefix: str = BRONZE_PREFIX


DEFAULT_SETTINGS = EnvelopeSettings()


def is_success() -> Column:
    """Return whether `http_status` is 2xx. A null status (timeout) counts as a failure."""
    return F.coalesce(F.col("http_status").between(200, 299), F.lit(False))


def folder_key(prefix: str) -> Column:
    """Build the key of a row's Bronze folder, with a trailing slash."""
    return F.format_string(
        "%s/ingest_date=%s/ingest_hour=%s/", F.lit(prefix.rstrip("/")), *HOUR_PARTITION
    )


def decode_responses(responses: DataFrame) -> DataFrame:
    """Add `is_json` and `item_count` for each body. The count is null for non-array bodies."""
    item_count = F.when(F.col("is_json"), F.json_array_length("body").cast("long"))
    return responses.withColumn("is_json", evaluate_once(is_json("body"))).withColumn(
        "item_count", item_count
    )


def build_envelopes(
    responses: DataFrame, settings: EnvelopeSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Filter to successful JSON responses and add partition columns and the envelope `content`.

    The response body is embedded in the envelope verbatim.
    """
    *header_fields, data_field = envelope_schema().names
    header = F.to_json(F.struct(*header_fields), _KEEP_NULLS)
    content = F.concat(
        F.regexp_replace(header, r"\}\z", f',"{data_field}":'), "body", F.lit("}")
    )
    provider_columns = {
        name: F.lit(getattr(settings, name))
        for name in ("source", "base_url", "endpoint")
    }
    return (
        decode_responses(responses.filter(is_success()))
        .filter("is_json")
        .withColumns(
            {
                "ingest_ts_utc": format_iso_timestamp("fetched_at"),
                **hour_partition("fetched_at"),
            }
        )
        .withColumns(provider_columns)
        .withColumn("content", content)
        .drop("body", "is_json", *provider_columns)
    )


def with_receipt(
    envelopes: DataFrame,
    existing_keys: DataFrame,
    settings: EnvelopeSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Add receipt columns to the output of `build_envelopes`.

    `object_key` contains the poll's timestamp to the second and eight hex digits: six from a hash
    of its id, and a two-digit sequence number that resolves rare collisions. The sequence
    continues after any colliding keys in `existing_keys`.
    """
    stem = F.format_string(
        "%smarkets_%s_%s",
        folder_key(settings.key_prefix),
        F.translate(F.substring("ingest_ts_utc", 1, 19), "T-:", "_"),
        F.substring(F.md5(F.col("response_id").cast("string")), 1, 6),
    )
    receipts = envelopes.withColumns(
        {
            "status": F.lit("ok"),
            "stem": stem,
            "coins_requested": F.array_size(F.split("requested_ids", ",")),
            "items_returned": F.col("item_count"),
        }
    )
    existing_stems = existing_keys.select(
        F.regexp_replace("object_key", r"..\.json\z", "").alias("stem")
    )
    sequence_number = (
        F.row_number().over(Window.partitionBy("stem").orderBy("status", "response_id"))
        - 1
    )
    return (
        receipts.unionByName(existing_stems, allowMissingColumns=True)
        .withColumn(
            "object_key", F.format_string("%s%02x.json", "stem", sequence_number)
        )
        .filter(F.col("status").isNotNull())
        .drop("stem")
    )


def pack_envelopes(quotes: DataFrame) -> DataFrame:
    """Nest flattened quotes into one row per poll, with `item_count`, `ids` and `content`.

    Quotes are sorted by descending market cap (NaN first, null last), then by id. A poll too large
    for a single value fails the job before it is collected, with an error identifying the poll.
    Range partitioning by folder and poll both co-locates each poll and prepares the result for
    writing: each task holds few folders, and a large folder is spread over many tasks.
    """
    keys = sorted(POLL_SCHEMA.names, key=lambda name: name not in HOUR_PARTITION)
    rank_window = Window.partitionBy(*keys).orderBy(
        F.desc_nulls_last("market_cap"), "id"
    )
    poll_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    error_message = F.concat(
        F.lit("too many quotes for one envelope: "), F.to_json(F.struct(*keys))
    )
    size_check = F.when(
        F.count("*").over(poll_window) > MAX_POLL_ROWS, F.raise_error(error_message)
    )
    ranked_quotes = F.collect_list(
        F.struct("place", F.struct(*QUOTE_SCHEMA.names).alias("quote"))
    )
    missing_fields = ("base_url", "requested_ids", "http_status")
    return (
        quotes.select(*SILVER_SCHEMA.names)
        .repartitionByRange(*keys)
        .withColumn("place", size_check.otherwise(F.row_number().over(rank_window)))
        .groupBy(*keys)
        .agg(
            F.sort_array(ranked_quotes)["quote"].alias("data"),
            F.count("*").alias("item_count"),
        )
        .withColumns(dict.fromkeys(missing_fields, F.lit(None).cast("string")))
        .select(
            *POLL_SCHEMA.names,
            "item_count",
            F.array_join("data.id", ",").alias("ids"),
            F.to_json(F.struct(*envelope_schema().names), _KEEP_NULLS).alias("content"),
        )
    )
