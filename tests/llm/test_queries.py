"""Test the corpus queries on sample and empty tables."""

import duckdb
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from marketlake.llm import queries
from marketlake.llm.vocabularies import default_path
from tests.llm.corpus import sorted_tuples

TABLES = ("documents", "pages")
WITH_SQL = (queries.removed_repeats, queries.archived_pages, queries.jaccard_components)
WITHOUT_SQL = (
    queries.packed_pieces,
    queries.predicted_languages,
    queries.shuffled_shards,
    queries.encoded_pieces,
    queries.repetition_verdicts,
)


@pytest.mark.parametrize("query", WITH_SQL)
def test_query_matches_reference_sql(spark, sample_dir, query):
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(queries.read_sql(query.__name__))
        result = query(spark, sample_dir)
        assert result.columns == expected.columns
        assert sorted_tuples(result.collect()) == sorted_tuples(expected.fetchall())


@pytest.mark.parametrize("query", [*WITH_SQL, *WITHOUT_SQL])
def test_empty_tables_return_no_rows(spark, sample_dir, tmp_path, query):
    for table in TABLES:
        schema = pq.read_schema(f"{sample_dir}/{table}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{table}.parquet")
    assert query(spark, str(tmp_path)).collect() == []


def test_language_prediction_accuracy_on_held_out_documents(spark, sample_dir):
    predictions_df = queries.predicted_languages(spark, sample_dir).filter("held_out")
    rows = predictions_df.join(
        queries.read_corpus(spark, sample_dir), "doc_id"
    ).collect()
    assert sum(row.lang == row.lang_pred for row in rows) > 0.98 * len(rows) > 100


def test_sample_encoding_matches_sentencepiece_and_round_trips(spark, sample_dir):
    reference = SentencePieceProcessor(model_file=default_path("piece_bpe_32k.model"))
    texts = dict(
        queries.read_corpus(spark, sample_dir).select("doc_id", "text").collect()
    )
    rows = queries.encoded_pieces(spark, sample_dir).collect()
    assert {row.doc_id: row.ids for row in rows} == {
        doc_id: reference.encode(text) for doc_id, text in texts.items()
    }
    assert all(row.round_trip for row in rows)
