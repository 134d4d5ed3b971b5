"""Test that the uniform shuffle produces exact shard sizes and the expected distributions."""

from collections import Counter
from math import comb

import numpy as np
import pyarrow.parquet as pq
import pytest

from marketlake.llm.sharding import (
    sample_hypergeometric,
    sample_target_counts,
    shuffle_into_shards,
    write_shards,
)
from marketlake.session import sql_settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sorted_tuples,
    with_extra_columns,
)


def test_separately_sampled_rows_form_matrix_with_exact_marginals():
    source_sizes = np.array([0, 7, 4 * 10**12, 1, 0, 10**11])
    target_sizes = np.array([source_sizes.sum() - 2 * 10**12 - 5, 0, 5, 2 * 10**12])
    matrix = np.array(
        [
            sample_target_counts(source_sizes, target_sizes, source, seed=1)
            for source in range(6)
        ]
    )
    assert matrix.min() == 0
    assert (matrix.sum(axis=1) == source_sizes).all() and (
        matrix.sum(axis=0) == target_sizes
    ).all()


@pytest.mark.parametrize(
    "draw",
    [
        lambda seed: sample_hypergeometric(
            np.random.default_rng(seed), np.array([2, 3, 5]), 4
        ),
        lambda seed: sample_target_counts(
            np.array([1, 2, 4, 3]), np.array([2, 3, 5]), 2, seed
        ),
    ],
    ids=["one draw", "matrix row"],
)
def test_counts_follow_hypergeometric_distribution(draw):
    observed = Counter(tuple(draw(seed)) for seed in range(4000))
    assert len(observed) == 11
    for (a, b, c), count in observed.items():
        expected = 4000 * comb(2, a) * comb(3, b) * comb(5, c) / comb(10, 4)
        assert abs(count - expected) < 4 * expected**0.5


def test_shards_are_balanced_contiguous_shuffled_and_deterministic(spark):
    def collect_assignments(seed):
        with sql_settings(
            spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}
        ):
            rows = shuffle_into_shards(
                spark.range(5003, numPartitions=7), 3, seed
            ).collect()
        return np.array(sorted(rows))

    ids, shards, slots = (baseline := collect_assignments(1)).T
    assert ids.tolist() == list(range(5003))
    for shard, size in enumerate([1668, 1668, 1667]):
        assert sorted(slots[shards == shard]) == list(range(size))
    for left, right in [(ids, shards), (ids, slots), (slots[1:], slots[:-1])]:
        assert abs(np.corrcoef(left, right)[0, 1]) < 0.05
    assert (collect_assignments(1) == baseline).all() and (
        collect_assignments(2) != baseline
    ).any()


def test_edge_case_rows_are_written_intact_in_slot_order(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "long " * 400_000),
        *[(1, "repeated")] * 3,
    ]
    docs = with_extra_columns(
        make_documents_df(spark, rows), "row", "source", "SHARD", "draw"
    )
    write_shards(shuffle_into_shards(docs, 5), str(tmp_path / "shards"))
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted_tuples(stored_df.drop("shard", "slot").collect()) == sorted_tuples(
        docs.drop("shard").collect()
    )
    for file in (tmp_path / "shards").glob("shard=*/*.parquet"):
        slots = pq.read_table(file)["slot"].to_pylist()
        assert slots == sorted(slots)


def test_trailing_shards_are_empty_with_fewer_rows_than_shards(spark):
    sharded_df = shuffle_into_shards(spark.range(2), 8)
    assert sorted_tuples(sharded_df.select("shard", "slot").collect()) == [
        (0, 0),
        (1, 0),
    ]
