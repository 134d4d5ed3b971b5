"""Tests for Order MinHash against its theoretical collision probabilities."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlake.llm.fingerprints import (
    OrderMinHash,
    as_hex,
    fingerprint_similarity,
    with_fingerprint,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    with_extra_columns,
)

A, B, C = (random_text(seed, 4000, 10**9) for seed in range(3))


@pytest.mark.parametrize(
    ("left", "right", "tuple_length", "chance"),
    [
        pytest.param(
            A + B, A + C, 1, 1 / 3, id="single k-mers agree as often as sets overlap"
        ),
        pytest.param(A + B, A + C, 2, 1 / 9, id="pairs need both of their k-mers"),
        pytest.param(A + B, B + A, 1, 1, id="single k-mers miss a swap"),
        pytest.param(A + B, B + A, 2, 1 / 2, id="pairs notice a swap"),
        pytest.param(A + B, B + A, 3, 1 / 4, id="triples notice it more"),
        pytest.param(A + "z" * 20, A + "z" * len(A), 1, 1 / 2, id="repeats count"),
        pytest.param(A, B, 2, 0, id="unrelated texts"),
    ],
)
def test_collision_rate_matches_theoretical_probability(
    left, right, tuple_length, chance
):
    left_signature, right_signature = OrderMinHash(
        tuple_length=tuple_length, size=2000
    ).signatures([left, right])
    assert np.mean(left_signature == right_signature) == pytest.approx(chance, abs=0.04)


def test_fingerprints_depend_only_on_full_text(spark):
    texts = [*EDGE_CASE_TEXTS, A * 20 + B * 10, A * 20 + C * 10]
    docs = make_documents_df(
        spark, [*enumerate(texts), *((None, text) for text in texts)]
    )
    fingerprinted_df = with_fingerprint(
        with_extra_columns(docs, "fingerprint", "hashes")
    )
    actual = fingerprinted_df.select(
        "fingerprint", as_hex(F.col("fingerprint")), "hashes"
    ).collect()
    expected = OrderMinHash().signatures([text or "" for text in texts * 2])
    assert [tuple(row) for row in actual] == [
        (hashes.view(np.int32).tolist(), hashes.astype(">u4").tobytes().hex(), "mine")
        for hashes in expected
    ]
    assert len(np.unique(expected, axis=0)) == len(texts) - 1
    assert with_fingerprint(docs.limit(0)).collect() == []


def test_similarity_is_fraction_of_matching_tuples(spark):
    assert (
        spark.range(1)
        .select(fingerprint_similarity(F.lit([1, 2, 3, 4]), F.lit([1, 3, 2, 4])))
        .first()[0]
        == 0.5
    )
