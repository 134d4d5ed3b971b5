"""Bronze data quality checks: malformed and duplicate files, schema drift, missing coins and hours."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.columns import evaluate_once, requested_coins
from marketlake.functions.documents import json_type, with_variant
from marketlake.functions.time import parse_timestamp
from marketlake.operators.flatten import envelope_coin_ids, with_envelope
from marketlake.operators.joins import prepare_join_side
from marketlake.schemas import HOUR_PARTITION
from marketlake.sources.scratch import materialize


def with_verdict(files: DataFrame) -> DataFrame:
    """Validate each file and add its `verdict`, `element_count` and `quote_count`.

    The verdict is `ok` if the file produces at least one Silver row. Otherwise it is the failure
    reason: `empty`, `malformed` (not exactly one JSON object), `no_array` or `no_quotes`.
    """
    quote_count = F.array_size(envelope_coin_ids())
    verdict = (
        F.when(_is_blank(), "empty")
        .when(F.col("envelope").isNull(), "malformed")
        .when(F.col("envelope.data").isNull(), "no_array")
        .when(quote_count == 0, "no_quotes")
        .otherwise("ok")
    )
    return with_envelope(files, ["id"]).select(
        *files.columns,
        verdict.alias("verdict"),
        F.array_size("envelope.data").cast("long").alias("element_count"),
        quote_count.cast("long").alias("quote_count"),
    )


def folder_inventory(files: DataFrame) -> DataFrame:
    """Return each folder's envelope count, non-array count, item total and ingest time range."""
    item_count = F.array_size("envelope.data")
    return (
        with_envelope(files, ["id"])
        .filter(F.col("envelope").isNotNull())
        .withColumn(
            "time", evaluate_once(parse_timestamp(F.col("envelope.ingest_ts_utc")))
        )
        .groupBy(*HOUR_PARTITION)
        .agg(
            F.count("*").alias("envelope_count"),
            F.count_if(item_count.isNull()).alias("non_array_count"),
            F.coalesce(F.sum(item_count), F.lit(0)).alias("item_total"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
        )
    )


def discover_quote_fields(files: DataFrame) -> DataFrame:
    """Return counts and first and last seen times for each top-level quote field and JSON type.

    Fields are deduplicated within each file, so counting files needs no distinct aggregation.
    """
    quotes = F.array_compact(
        F.try_variant_get("_content", "$.data", "array<map<string,variant>>")
    )
    field_occurrences = F.flatten(F.transform(quotes, _typed_fields))
    occurrences_by_unit = F.create_map(
        F.lit("element"), "sightings", F.lit("file"), F.array_distinct("sightings")
    )
    type_and_name = F.split("sighting", ":", 2)
    counts = (
        with_variant(files, "_content", "content")
        .select("landed_at", evaluate_once(field_occurrences).alias("sightings"))
        .select("landed_at", F.explode(occurrences_by_unit).alias("unit", "sightings"))
        .select("landed_at", "unit", F.explode("sightings").alias("sighting"))
        .groupBy("sighting")
        .agg(
            type_and_name[1].alias("field_name"),
            type_and_name[0].alias("json_type"),
            F.count_if(F.col("unit") == "element").alias("element_count"),
            F.count_if(F.col("unit") == "file").alias("file_count"),
            F.min("landed_at").alias("first_seen"),
            F.max("landed_at").alias("last_seen"),
        )
    )
    return counts.drop("sighting")


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Find files that duplicate an earlier file's content and are double-counted in Silver.

    `original_key` is the earliest of the `copies` to land, with ties broken by the smallest key.
    `quote_count` is the number of Silver rows the duplicate adds; files without quotes add none
    and are excluded. Only content hashes are shuffled, never the content itself.
    """
    digest = F.unhex(F.sha2("content", 256)).alias("digest")
    metadata_columns = ["object_key", *HOUR_PARTITION, "landed_at", "quote_count"]
    files_with_quotes = with_verdict(files).filter(F.col("quote_count") > 0)
    digests = materialize(files_with_quotes.select(*metadata_columns, digest))
    earliest_file = F.min(F.struct("landed_at", "object_key"))
    originals = (
        digests.groupBy("digest")
        .agg(
            earliest_file["object_key"].alias("original_key"),
            F.count("*").alias("copies"),
        )
        .filter(F.col("copies") > 1)
    )
    return (
        digests.join(prepare_join_side(originals), "digest")
        .filter(F.col("object_key") != F.col("original_key"))
        .select(*metadata_columns, "original_key", "copies")
    )


def missing_requested_coins(files: DataFrame) -> DataFrame:
    """Return requested ids missing from responses, with daily requested and missing poll counts."""
    requested_ids = requested_coins("envelope.requested_ids")

    def flag_ids(ids: Column, is_missing: bool) -> Column:
        return F.transform(
            ids,
            lambda coin: F.struct(
                coin.alias("requested_id"), F.lit(is_missing).alias("missing")
            ),
        )

    flagged_ids = F.concat(
        flag_ids(F.array_except(requested_ids, envelope_coin_ids()), True),
        flag_ids(F.array_intersect(requested_ids, envelope_coin_ids()), False),
    )
    return (
        with_envelope(files, ["id"])
        .select("ingest_date", F.inline(flagged_ids))
        .groupBy("ingest_date", "requested_id")
        .agg(
            F.count("*").alias("requested_polls"),
            F.count_if("missing").alias("missing_polls"),
        )
        .filter(F.col("missing_polls") > 0)
    )


def reconcile_layers(files: DataFrame, silver: DataFrame) -> DataFrame:
    """Reconcile per-coin row counts between each Bronze folder and its Silver partition."""
    bronze_rows = (
        with_envelope(files, ["id"])
        .select(
            *HOUR_PARTITION,
            F.posexplode_outer(envelope_coin_ids()).alias("position", "id"),
        )
        .select(
            *HOUR_PARTITION,
            "id",
            (F.coalesce("position", F.lit(0)) == 0).alias("opens_file"),
            F.col("id").isNotNull().alias("in_bronze"),
        )
    )
    silver_rows = silver.select(*HOUR_PARTITION, "id", F.lit(True).alias("in_silver"))
    coin_counts = (
        bronze_rows.unionByName(silver_rows, allowMissingColumns=True)
        .groupBy(*HOUR_PARTITION, "id")
        .agg(
            F.count_if("opens_file").alias("files"),
            F.count_if("in_bronze").alias("raw"),
            F.count_if("in_silver").alias("loaded"),
        )
    )
    bronze_count = F.col("raw")
    silver_count = F.col("loaded")
    status = (
        F.when(F.sum("files") == 0, "no_bronze")
        .when(F.sum(bronze_count) == 0, "no_quotes")
        .when(F.sum(silver_count) == 0, "not_loaded")
        .when(F.bool_and(bronze_count == silver_count), "match")
        .otherwise("differs")
    )
    return coin_counts.groupBy(*HOUR_PARTITION).agg(
        F.sum("files").alias("file_count"),
        F.sum(bronze_count).alias("bronze_rows"),
        F.sum(silver_count).alias("silver_rows"),
        F.count_if((bronze_count > 0) & (silver_count == 0)).alias("bronze_only_coins"),
        F.count_if((bronze_count == 0) & (silver_count > 0)).alias("silver_only_coins"),
        status.alias("status"),
    )


def _is_blank() -> Column:
    return ~F.col("content").rlike(r"[^ \t\r\n]")


def _typed_fields(quote: Column) -> Column:
    """Return a quote's fields as an array of `<JSON type>:<name>` strings."""
    return F.map_values(
        F.transform_values(
            quote, lambda name, value: F.concat_ws(":", json_type(value), name)
        )
    )
