"""Test the corpus pipeline on synthetic documents with known data quality issues."""

import pytest

import corpus_pipeline
from marketlake.sources.scratch import materialize_as_table
from tests.llm.corpus import random_text, sorted_tuples, with_extra_columns

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def make_document(doc_id, text, lang="en"):
    return doc_id, text, lang, None, None if text is None else len(text)


def test_each_stage_removes_only_its_target_rows(spark):
    passage = random_text(50, 55)
    clean_rows = [make_document(n, f" {random_text(n, 80)}\n") for n in range(5)] + [
        make_document(None, random_text(9, 50_000))
    ]
    unlabelled = make_document(5, random_text(5, 80), None)
    original = make_document(10, random_text(10, 200))
    shared_passage_rows = [
        make_document(n, f"{random_text(n, 90)} {passage}") for n in (20, 21)
    ]
    dropped_by_stage = {
        "language_id": [
            make_document(30, None),
            make_document(31, ""),
            make_document(32, "1 2 3 " * 20),
        ],
        "quality_rules": [
            make_document(33, random_text(33, 10)),
            make_document(34, f"{random_text(34, 10)} " * 9),
        ],
        "near_duplicates": [
            original,
            make_document(11, original[1]),
            make_document(12, random_text(10, 190)),
        ],
        "substring_dedup": [make_document(22, passage)],
    }
    rows_to_drop = [row for rows in dropped_by_stage.values() for row in rows]
    docs = spark.createDataFrame(
        [*clean_rows, unlabelled, original, *shared_passage_rows, *rows_to_drop], SCHEMA
    )
    docs = with_extra_columns(
        docs, "doc", "score", "kept", "n_words", "node", "kept_text"
    )
    expected_dtypes = docs.dtypes
    retained_rows = [*clean_rows, make_document(5, unlabelled[1]), original]

    *filters, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filters:
        docs = materialize_as_table(stage(spark, docs, ""))
        del rows_to_drop[: len(dropped_by_stage[name])]
        if name == "substring_dedup":
            shared_passage_rows = [
                make_document(n, f"{random_text(n, 90)} ") for n in (20, 21)
            ]
        expected = [
            (*row, *["mine"] * 8)
            for row in [*retained_rows, *shared_passage_rows, *rows_to_drop]
        ]
        assert docs.dtypes == expected_dtypes
        assert sorted_tuples(docs.collect()) == sorted_tuples(expected), name
    packed_doc_ids = {row.doc_id for row in pack(spark, docs, "").collect()}
    assert packed_doc_ids == {row[0] for row in [*retained_rows, *shared_passage_rows]}


@pytest.mark.parametrize("ids", [[], [1, 2]], ids=["empty", "without labels"])
def test_pipeline_runs_end_to_end_without_language_labels(spark, tmp_path, ids):
    docs = spark.createDataFrame(
        [make_document(n, random_text(n, 40), None) for n in ids], SCHEMA
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert (
        sorted(
            row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
        )
        == ids
    )
