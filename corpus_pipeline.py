"""A five-stage pipeline from raw documents to packed training sequences.

Every stage takes `(spark, docs, sf_dir)` and uses only `docs`, the output of the previous stage.
The first four stages preserve the input columns, including any extra ones, regardless of name.
Every stage returns an empty table for empty input, and text is never truncated on read.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.batches import columns_except
from marketlake.llm.jaccard_join import drop_near_duplicates
from marketlake.llm.language_id import LETTER, fit_language_model, with_language
from marketlake.llm.packing import pack_documents
from marketlake.llm.queries import read_corpus
from marketlake.llm.repetition import with_repetition_checks
from marketlake.llm.substring_dedup import remove_duplicate_substrings
from marketlake.sources.scratch import materialize_as_table

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on labelled documents and keep documents with a dominant language.

    A null `lang` is filled with the prediction. Documents whose text is null or has no letters are
    dropped. If no document is labelled, no model can be trained and all other documents are kept.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(LETTER))
    filtered = with_language(_pack_doc_struct(docs), model).filter(
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    return _unpack_doc_struct(
        filtered, docs.columns, lang=F.coalesce("doc.lang", "lang_pred")
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short (including null or empty text) or too repetitive."""
    return _unpack_doc_struct(
        with_repetition_checks(_pack_doc_struct(docs)).filter("kept"), docs.columns
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact duplicates, near duplicates and repeated rows, keeping the lowest id per group."""
    return drop_near_duplicates(docs, width=5, percent=80)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate substrings of 50 or more words and update `n_chars`.

    Documents with no words left are dropped. Documents with no words removed are unchanged.
    """
    is_unchanged = F.col("n_removed") == 0
    deduplicated = remove_duplicate_substrings(_pack_doc_struct(docs), min_words=50)
    return _unpack_doc_struct(
        deduplicated.filter(is_unchanged | (F.col("n_removed") < F.col("n_words"))),
        docs.columns,
        text=F.when(is_unchanged, F.col("text")).otherwise(F.col("kept_text")),
        n_chars=F.when(is_unchanged, F.col("doc.n_chars")).otherwise(
            F.length("kept_text")
        ),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's token ids and position."""
    return pack_documents(docs, capacity=2048)


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `STAGES` on `documents` in `sf_dir`, materializing each result in shared storage."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_as_table(stage(spark, docs, sf_dir))
    return docs


def _pack_doc_struct(docs: DataFrame) -> DataFrame:
    """Select id and text, and nest all columns except `text` in `doc` to avoid name collisions."""
    return docs.select(
        "doc_id", "text", F.struct(*columns_except(docs, ["text"])).alias("doc")
    )


def _unpack_doc_struct(
    df: DataFrame, columns: list[str], **overrides: Column
) -> DataFrame:
    exprs = {"text": F.col("text")} | overrides
    return df.select(
        *(exprs.get(name, F.col("doc")[name]).alias(name) for name in columns)
    )
