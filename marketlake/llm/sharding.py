"""Uniform random permutation of rows into exactly sized shards, using a single shuffle exchange.

See Gustedt, "Efficient sampling of random permutations" (2008). Under a uniform permutation, the
row counts sent from each input partition to each target form a hypergeometric matrix. That matrix
is sampled first. Each partition then randomly assigns its rows to targets according to those
counts, and each target permutes the rows it receives.

A target is a `cell`: a range of one shard's slots, roughly the size of an input partition, so no
single task has to process a whole shard. The full matrix is never materialized, because each
partition samples its own row.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlake.llm.arrays import lengths_to_offsets
from marketlake.llm.batches import columns_except, get_shuffle_partitions
from marketlake.sources.scratch import materialize
from marketlake.sources.shipping import ship_library

_MATRIX_STREAM, _PERMUTATION_STREAM = range(2)


def shuffle_into_shards(df: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Assign each row a random `shard` and a `slot`, a contiguous zero-based index in that shard.

    Shard row counts differ by at most one, and every permutation is equally likely. The result is
    deterministic for the same seed and input partitions. The input is checkpointed first, so a
    retried task reads the same rows in the same order.

    Assignment ignores column values, so nulls, long texts and duplicate rows need no special
    handling and key skew cannot occur. With fewer rows than shards, the last shards are empty. Empty
    input produces empty output. Other columns are preserved unless an output column has the same
    name.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    ship_library(df.sparkSession)
    checkpointed = materialize(
        df.select(F.struct(*columns_except(df, ["shard", "slot"])).alias("row"))
    )
    with_partition_id = checkpointed.withColumn("source", F.spark_partition_id())
    partition_counts = dict(with_partition_id.groupBy("source").count().collect())
    source_sizes = np.array(
        [
            partition_counts.get(source_id, 0)
            for source_id in range(max(partition_counts, default=0) + 1)
        ]
    )

    cells_per_shard = math.ceil(
        max(len(source_sizes), get_shuffle_partitions(df)) / shards
    )
    cell_sizes = np.array(
        [
            _split_evenly(shard_size, cells_per_shard)
            for shard_size in _split_evenly(source_sizes.sum(), shards)
        ]
    )
    first_slots = (cell_sizes.cumsum(axis=1) - cell_sizes).ravel()

    def assign_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        targets = None
        for batch in batches:
            if targets is None:
                source_id = batch["source"][0].as_py()
                rng = np.random.default_rng([seed, _PERMUTATION_STREAM, source_id])
                counts = sample_target_counts(
                    source_sizes, cell_sizes.ravel(), source_id, seed
                )
                targets = rng.permutation(np.repeat(np.arange(cell_sizes.size), counts))
            cell_ids = targets[: len(batch)]
            targets = targets[len(batch) :]
            yield pa.record_batch(
                {
                    "row": batch["row"],
                    "cell": cell_ids.astype(np.int32),
                    "first_slot": first_slots[cell_ids],
                    "draw": rng.integers(2**63, size=len(batch)),
                    "second_draw": rng.integers(2**63, size=len(batch)),
                }
            )

    assignment_schema = StructType.fromDDL(
        "cell int, first_slot long, draw long, second_draw long"
    )
    assigned = with_partition_id.mapInArrow(
        assign_cells, StructType([*checkpointed.schema, *assignment_schema])
    )
    cell_window = Window.partitionBy("cell").orderBy("draw", "second_draw")
    slot = F.col("first_slot") + F.row_number().over(cell_window) - 1
    shard = F.floor(F.col("cell") / cells_per_shard).cast("int")
    return (
        assigned.repartitionById(cell_sizes.size, F.col("cell"))
        .select("row", shard.alias("shard"), slot.alias("slot"))
        .select("row.*", "shard", "slot")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of `shuffle_into_shards` to a new Parquet directory partitioned by shard."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def sample_target_counts(
    source_sizes: np.ndarray, target_sizes: np.ndarray, source_id: int, seed: int
) -> np.ndarray:
    """Sample the number of rows that one source partition sends to each target.

    The range of sources is bisected repeatedly, and each step samples how target capacity is split
    between the halves. The RNG is seeded by the range, so all sources in it sample the same split.
    """
    source_offsets = lengths_to_offsets(source_sizes)
    low, high = 0, len(source_sizes)
    while high - low > 1:
        middle = (low + high) // 2
        rng = np.random.default_rng([seed, _MATRIX_STREAM, low, high])
        lower_counts = sample_hypergeometric(
            rng, target_sizes, source_offsets[middle] - source_offsets[low]
        )
        if source_id < middle:
            high, target_sizes = middle, lower_counts
        else:
            low = middle
            target_sizes = target_sizes - lower_counts
    return target_sizes


def sample_hypergeometric(
    rng: np.random.Generator, class_sizes: np.ndarray, sample_size: int
) -> np.ndarray:
    """Sample `sample_size` items uniformly without replacement and return the count per class.

    NumPy's sampler is limited to a billion items. This one selects every item with equal
    probability, then adds or removes items in the same way until the size is exact. Every step is
    symmetric in the items, so all subsets of `sample_size` items are equally likely.
    """
    counts = np.zeros_like(class_sizes)
    while deficit := sample_size - counts.sum():
        pool = class_sizes - counts if deficit > 0 else counts
        counts = counts + np.sign(deficit) * rng.binomial(
            pool, abs(deficit) / pool.sum()
        )
    return counts


def _split_evenly(total: int, num_parts: int) -> np.ndarray:
    return total // num_parts + (np.arange(num_parts) < total % num_parts)
