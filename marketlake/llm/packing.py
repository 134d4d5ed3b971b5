"""Pack documents into training sequences using best-two-fit bin packing.

See Friesen and Langston, "Analysis of a compound bin packing algorithm" (1991). A sequence is
filled greedily, longest document first. Its shortest document is then replaced by the best-fitting
pair of unpacked documents, if that leaves less unused capacity.

Pieces are hash-partitioned into pools of bounded size, each a uniform sample of the corpus, and
each pool is packed in one task. Texts are tokenized once and pieces are shuffled once.
"""

from bisect import bisect_right, insort

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlake.llm.arrays import binary_array, lengths_to_offsets, concat_ranges
from marketlake.llm.batches import (
    quoted_column,
    estimate_partitions,
    map_batches,
    partition_by_group,
    sanitized_text,
)
from marketlake.llm.segments import ENCODE_SLICE_BYTES
from marketlake.llm.vocabularies import (
    default_path,
    load_tokenizer,
    broadcast_tokenizer,
)


def pack_documents(
    docs: DataFrame,
    capacity: int = 2048,
    tokenizer_path: str | None = None,
    eos_id: int = 0,
    pool_bytes: int = 16 * 2**20,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most `capacity` tokens.

    Each document's token ids are followed by `eos_id`. A document is split only if it exceeds
    `capacity`: the first piece holds the remainder and the others are full. Returns one row per
    piece with `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length`,
    `ids` (little-endian uint32), `sequence_id` and `offset`. Pieces in a sequence are contiguous
    from offset 0. Each pool covers about `pool_bytes` of text, and the result does not depend on
    row order or partitioning.

    A null or empty text yields only the EOS token. Every row is a document, even if its id is null
    or duplicated. Pieces of equal length are placed in document id order. Other columns are
    ignored. Empty input returns an empty DataFrame.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    path = tokenizer_path or default_path("byte_bpe_50k.json")
    tokenizer = broadcast_tokenizer(docs.sparkSession, path, load_tokenizer)
    texts = docs.select(
        quoted_column(docs, doc_id).alias("doc_id"),
        sanitized_text(docs, text).alias("text"),
    )

    def tokenize(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, offsets = tokenizer()(batch["text"])
        ids = np.insert(ids, offsets[1:], eos_id)
        return _split_documents(batch["doc_id"], ids, np.diff(offsets) + 1, capacity)

    piece_fields = StructType.fromDDL("piece int, start long, length long, ids binary")
    piece_schema = StructType([texts.schema["doc_id"], *piece_fields])
    pieces = map_batches(texts, tokenize, piece_schema, ENCODE_SLICE_BYTES)
    num_pools = estimate_partitions(texts, pool_bytes)
    pool_id = F.pmod(F.xxhash64("doc_id", "piece", "ids"), F.lit(num_pools)).cast("int")
    output_schema = StructType(
        [*pieces.schema, *StructType.fromDDL("sequence_id long, offset long")]
    )

    def pack_pool(pool: pa.Table) -> pa.Table:
        sort_keys = [
            (name, "ascending") for name in ("doc_id", "piece", "start", "ids")
        ]
        order = pc.sort_indices(pool, sort_keys).to_numpy()
        sequence_ids, offsets = np.empty((2, len(pool)), np.int64)
        sequence_ids[order], offsets[order] = best_two_fit(
            pool["length"].to_numpy()[order], capacity
        )
        sequence_ids += pool["pool"][0].as_py() << 32
        return pa.table(
            [*pool.drop_columns("pool").columns, sequence_ids, offsets],
            output_schema.names,
        )

    by_pool = partition_by_group(pieces.withColumn("pool", pool_id), "pool", num_pools)
    return by_pool.applyInArrow(pack_pool, output_schema)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate `pack_documents` output into one row per sequence, with `doc_ids` and `offsets`."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_pieces.alias("p")
    )
    return sequences.select(
        "sequence_id",
        "length",
        F.aggregate("p.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.col("p.doc_id").alias("doc_ids"),
        F.col("p.offset").alias("offsets"),
    )


def best_two_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the bin index and offset of each item. Lengths must be between 1 and `capacity`."""
    remaining = _RemainingLengths(lengths)
    bins = []
    while remaining.lengths:
        bin_items, free_space = [], capacity
        while length := remaining.longest_within(free_space):
            bin_items.append(remaining.take(length))
            free_space -= length
        if free_space and len(bin_items) > 1:
            pair = remaining.best_pair(free_space + bin_items[-1])
            if sum(pair) > bin_items[-1]:
                remaining.put_back(bin_items.pop())
                bin_items += [remaining.take(length) for length in pair]
        bins.append(bin_items)

    # Items of equal length are interchangeable: the n-th item gets the n-th slot of that length.
    slot_lengths = np.array(
        [length for bin_items in bins for length in bin_items], np.int64
    )
    item_counts = np.array([len(bin_items) for bin_items in bins], np.int64)
    bin_ids = np.repeat(np.arange(len(bins)), item_counts)
    global_offsets = lengths_to_offsets(slot_lengths)[:-1]
    offsets = global_offsets - global_offsets[lengths_to_offsets(item_counts)[bin_ids]]
    item_to_slot = np.empty(len(lengths), np.int64)
    item_to_slot[np.argsort(lengths, kind="stable")] = np.argsort(
        slot_lengths, kind="stable"
    )
    return bin_ids[item_to_slot], offsets[item_to_slot]


class _RemainingLengths:
    """A multiset of unpacked item lengths, stored as sorted distinct lengths and their counts."""

    def __init__(self, lengths: np.ndarray):
        self.counts = np.bincount(lengths)
        self.lengths = np.flatnonzero(self.counts).tolist()

    def longest_within(self, free_space: int) -> int:
        """Return the largest length that fits in `free_space`, or 0 if none does."""
        index = bisect_right(self.lengths, free_space)
        return self.lengths[index - 1] if index else 0

    def best_pair(self, free_space: int) -> tuple[int, ...]:
        """Return the two lengths with the largest sum that fits. Ties go to the most even pair."""
        lengths = np.flatnonzero(self.counts[:free_space])
        shorter = lengths[2 * lengths <= free_space][::-1]
        longer = lengths[np.searchsorted(lengths, free_space - shorter, "right") - 1]
        sums = np.where(
            (longer > shorter) | (self.counts[shorter] > 1), longer + shorter, 0
        )
        return (
            (int(longer[sums.argmax()]), int(shorter[sums.argmax()]))
            if sums.any()
            else ()
        )

    def take(self, length: int) -> int:
        self.counts[length] -= 1
        if not self.counts[length]:
            del self.lengths[bisect_right(self.lengths, length) - 1]
        return length

    def put_back(self, length: int) -> None:
        if not self.counts[length]:
            insort(self.lengths, length)
        self.counts[length] += 1


def _split_documents(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // capacity)
    doc_index = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_index = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    end = (
        doc_lengths[doc_index] - (piece_counts[doc_index] - 1 - piece_index) * capacity
    )
    length = np.minimum(end, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "piece": piece_index.astype(np.int32),
            "start": end - length,
            "length": length,
            "ids": binary_array(ids, lengths_to_offsets(length)),
        }
    )
