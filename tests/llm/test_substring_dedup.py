"""Test substring deduplication against brute-force n-gram counts."""

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from marketlake.llm.substring_dedup import (
    _build_probe_records,
    remove_duplicate_substrings,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    sorted_tuples,
    with_extra_columns,
    split_words,
)


def reference_dedup(rows, width):
    def extract_ngrams(words):
        return [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]

    counts = Counter(
        ngram for _, text in rows for ngram in extract_ngrams(split_words(text))
    )
    for doc_id, text in rows:
        words = split_words(text)
        duplicate_starts = (
            i for i, ngram in enumerate(extract_ngrams(words)) if counts[ngram] > 1
        )
        removed_positions = {
            i + offset for i in duplicate_starts for offset in range(width)
        }
        retained_words = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        yield doc_id, len(words), len(removed_positions), sorted(
            removed_positions
        ), retained_words


def collect_dedup_results(result):
    for row in result.collect():
        removed_positions = [
            i for start, end in row.removed_spans for i in range(start, end)
        ]
        assert all(
            a.end < b.start for a, b in zip(row.removed_spans, row.removed_spans[1:])
        )
        yield row.doc_id, row.n_words, row.n_removed, removed_positions, split_words(
            row.kept_text
        )


@pytest.mark.parametrize(("width", "vocabulary"), [(1, 9000), (8, 4), (13, 2)])
def test_matches_reference_on_random_and_edge_case_texts(spark, width, vocabulary):
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(seed, seed, vocabulary) for seed in range(90)),
    ]
    rows = [
        *enumerate(texts),
        (20, texts[20]),
        (21, random_text(-200, 30)),
        (None, random_text(-201, 30)),
    ]
    result = remove_duplicate_substrings(
        make_documents_df(spark, rows), width, bucket_bytes=1000
    )
    assert sorted_tuples(collect_dedup_results(result)) == sorted_tuples(
        reference_dedup(rows, width)
    )


def test_finds_duplicates_at_every_alignment_across_many_documents_and_in_long_text(
    spark,
):
    rng = Random(5)

    def pad_passage(passage, prefix_length):
        return f"{random_text(rng.random(), prefix_length)} {passage} {random_text(rng.random(), 3)}"

    texts = [
        pad_passage(random_text(100 * length + prefix_length, length), offset)
        for length in (34, 35, 36)
        for prefix_length in range(19)
        for offset in (prefix_length, rng.randrange(19))
    ]
    texts += [pad_passage(random_text(7, 40), i % 5) for i in range(120)]
    texts += [
        pad_passage(random_text(8, 35), 120_000),
        pad_passage(random_text(8, 35), 1),
        "same " * 36,
        "other " * 35,
    ]
    rows = list(enumerate(texts))
    result = remove_duplicate_substrings(make_documents_df(spark, rows), 35)
    assert sorted_tuples(collect_dedup_results(result)) == sorted_tuples(
        reference_dedup(rows, 35)
    )


def test_removes_only_duplicate_spans_and_preserves_other_columns(spark):
    rows = [(1, " one\ttwo\n\na b  c\nthree  "), (2, "a b c"), (3, "\n untouched \n")]
    docs = with_extra_columns(
        make_documents_df(spark, rows), "owner", "spans", "n_removed"
    )
    result = remove_duplicate_substrings(docs, 3).select(
        "kept_text", "n_removed", "owner", "spans", "`a.b`"
    )
    assert sorted_tuples(result.collect()) == sorted_tuples(
        (text, n_removed, "mine", "mine", "mine")
        for text, n_removed in [
            (" one\ttwo\n\nthree  ", 3),
            ("", 3),
            ("\n untouched \n", 0),
        ]
    )


def test_passage_shared_by_all_documents_does_not_skew_buckets():
    bucket_sizes = Counter()
    for seed in range(200):
        owner_ids = np.random.default_rng(seed).integers(2**63, size=50)
        batch = pa.record_batch({"owner": owner_ids, "text": [random_text(1, 18)] * 50})
        for row in _build_probe_records(18, 100, batch).to_pylist():
            bucket_sizes[row["bucket"]] += len(row["keys"])
    assert max(bucket_sizes.values()) < 0.07 * bucket_sizes.total()
