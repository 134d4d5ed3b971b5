"""Queries that run the corpus operators on a data directory with production settings."""

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm import warc
from marketlake.llm.batches import checkpoint_and_release_shuffles
from marketlake.llm.jaccard_join import jaccard_join
from marketlake.llm.language_id import fit_language_model, with_language
from marketlake.llm.packing import pack_documents
from marketlake.llm.repetition import with_repetition_checks
from marketlake.llm.sentence_pieces import decode_pieces, encode_pieces
from marketlake.llm.sharding import shuffle_into_shards
from marketlake.llm.substring_dedup import remove_duplicate_substrings
from marketlake.llm.words import SEPARATOR
from marketlake.session import apply_default_config
from marketlake.sources.files import join_path
from marketlake.sources.scratch import new_scratch_path


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the `documents`, `pages` or `conversations` table from a data directory."""
    return apply_default_config(spark).read.parquet(
        join_path(data_dir, f"{name}.parquet")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and checksum."""
    pieces = pack_documents(read_corpus(spark, data_dir), capacity=2048)
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def removed_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of 35+ words; return word counts and a hash of the kept words."""
    deduplicated = remove_duplicate_substrings(
        read_corpus(spark, data_dir).select("doc_id", "text"), min_words=35
    )
    normalized_text = F.trim(F.regexp_replace("kept_text", f"{SEPARATOR}+", " "))
    digest = F.sha2(normalized_text, 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% of the documents from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read_corpus(spark, data_dir).withColumn("held_out", held_out)
    model = fit_language_model(docs.filter(~F.col("held_out")))
    return with_language(docs, model).select("doc_id", "held_out", "lang_pred", "score")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to new, deduplicated WARC archives and read back each page's record."""
    archive_dir = new_scratch_path(spark, "archives")
    records = warc.page_records(read_corpus(spark, data_dir, "pages"))
    warc.write_archives(warc.deduplicate(records, min_bytes=100), archive_dir)
    stored_records = warc.read_archives(spark, archive_dir).select(
        *("page_id", "record_id", "record_type", "refers_to"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
    )
    return warc.resolve_revisits(
        checkpoint_and_release_shuffles(stored_records),
        ["payload_bytes", "payload_digest"],
    ).select(
        F.col("page_id").cast("long"),
        *("payload_bytes", "payload_digest", "record_type"),
        F.col("original_page_id").cast("long").alias("refers_to"),
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position, size and checksum in eight shuffled, equal-count shards."""
    sharded = shuffle_into_shards(
        read_corpus(spark, data_dir).select("doc_id", "text"), shards=8
    )
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return sharded.select(
        "doc_id",
        (F.octet_length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def encoded_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    docs = read_corpus(spark, data_dir).select(
        "doc_id", "text", digest.alias("text_sha256")
    )
    return decode_pieces(encode_pieces(docs)).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        "ids",
        digest.alias("decoded_sha256"),
        (digest == F.col("text_sha256")).alias("round_trip"),
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's links and component at 90% Jaccard similarity of 3-word shingles."""
    return jaccard_join(read_corpus(spark, data_dir), width=3, percent=90)


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's noise and repetition metrics and whether it passes quality checks."""
    checked_docs = with_repetition_checks(
        read_corpus(spark, data_dir).select("doc_id", "text")
    )
    return checked_docs.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "longest_repeat", "covered_chars"),
    )


def read_sql(name: str) -> str:
    """Read the DuckDB equivalent of the named query, to the extent that SQL can express it."""
    return (files("marketlake.llm") / "sql" / f"{name}.sql").read_text()
