"""Corpus-wide substring deduplication using fixed-size blocks as anchors.

1. Index. Split each text into non-overlapping blocks of half the minimum repeat length, so every
   occurrence of a repeat contains a whole block.
2. Probe. Look up every rolling window of that size in the block index. A match is a hit for both
   the window and the block.
3. Extend. Extend each hit to the minimum repeat length at every possible alignment. Extensions that
   match an extension of another hit are duplicates. Merge overlapping ones into maximal spans.

Hits are compared by grouping rather than pairwise, so a passage in a million documents costs a
million records. Each extension is keyed by a 64-bit hash within a bucket chosen by separate hash
bits. Buckets have a fixed size, so the false positive probability is below 1e-12 per extension
regardless of corpus size.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    list_array,
    concat_ranges,
    run_offsets,
    run_start_mask,
    window_hashes,
)
from marketlake.llm.batches import (
    quoted_column,
    estimate_partitions,
    map_batches,
    checkpoint_and_release_shuffles,
    get_shuffle_partitions,
    sanitized_text,
    with_kernel_columns,
)
from marketlake.llm.bundles import (
    BUNDLE_BATCH_BYTES,
    bundle_records,
    bundle_schema,
    apply_per_bucket,
    owner_runs,
    unbundle,
)
from marketlake.llm.words import Words

# Salt any window that occurs more than this many times in one batch.
_HOT_KEY_THRESHOLD = 4
_SPANS_TYPE = "array<struct<start: int, end: int>>"
_BUNDLE_SCHEMA = bundle_schema("keys", "marks")


def remove_duplicate_substrings(
    docs: DataFrame,
    min_words: int = 50,
    bucket_bytes: int = 16 * 2**20,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove every sequence of `min_words` words that occurs more than once in the corpus.

    Duplicates are detected in the original input, and all occurrences are removed, including the
    first and those within a single document. Adds `n_words`, `n_removed`, `removed_spans`
    (end-exclusive word positions) and `kept_text`, which omits the removed words and their trailing
    whitespace but is otherwise unchanged. Each task matches the windows of about `bucket_bytes` of
    text at a time.

    Null or empty text has no words and an empty `kept_text`. Text is never truncated. Each input row
    is a separate document and produces one output row regardless of its id, so all passages in a
    duplicated row count as duplicates. Empty input produces empty output. Other columns are
    preserved unless an output column has the same name.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    doc_key = F.xxhash64(quoted_column(docs, doc_id), quoted_column(docs, text))
    texts = docs.select(
        doc_key.alias("owner"), sanitized_text(docs, text).alias("text")
    )
    buckets = max(
        estimate_partitions(texts, bucket_bytes), get_shuffle_partitions(docs)
    )
    block = (min_words + 1) // 2
    slack = min_words - block

    probes = map_batches(
        texts,
        partial(_build_probe_records, block, buckets),
        _BUNDLE_SCHEMA,
        BUNDLE_BATCH_BYTES,
    )
    hits = checkpoint_and_release_shuffles(
        _matched_spans(probes, buckets, np.uint32, slack + 1)
    )
    extend_hits = partial(_extend_matches, min_words, slack, buckets)
    extensions = map_batches(
        texts.join(hits, "owner"), extend_hits, _BUNDLE_SCHEMA, BUNDLE_BATCH_BYTES
    )
    duplicates = checkpoint_and_release_shuffles(
        _matched_spans(extensions, buckets, np.uint64, min_words)
    )

    return with_kernel_columns(
        docs.join(duplicates, doc_key == duplicates["owner"], "left"),
        _remove_spans,
        [sanitized_text(docs, text), F.coalesce(duplicates["spans"], F.array())],
        f"n_words long, n_removed long, removed_spans {_SPANS_TYPE}, kept_text string",
        keep=docs,
    )


def _build_probe_records(
    block: int, buckets: int, batch: pa.RecordBatch
) -> pa.RecordBatch:
    """Build one record per rolling window, indexing those that start at a multiple of `block`."""
    words = Words(batch["text"])
    window_starts, rows = words.windows(block)
    hashes = window_hashes(words.hashes, block)[window_starts]
    positions = window_starts - words.bounds[rows]
    # 32-bit keys suffice here because a collision only costs an extension that fails to match.
    keys = hashes.astype(np.uint32)
    doc_keys = batch["owner"].to_numpy()[rows]
    return _bundle_by_hash(
        hashes, buckets, keys, doc_keys, positions, is_indexed=positions % block == 0
    )


def _extend_matches(
    min_words: int, slack: int, buckets: int, batch: pa.RecordBatch
) -> pa.RecordBatch:
    """Build one record for each window of `min_words` words that contains a hit."""
    words = Words(batch["text"])
    rows, starts, ends = _flatten_spans(batch["spans"])
    starts = np.maximum(starts - slack, 0)
    counts = np.maximum(
        np.minimum(ends - slack, words.counts[rows] - min_words + 1) - starts, 0
    )
    positions = concat_ranges(starts, counts)
    rows = np.repeat(rows, counts)
    window_starts = words.bounds[rows] + positions
    hashes, keys = (
        window_hashes(words.hashes, min_words, seed)[window_starts] for seed in (1, 2)
    )
    doc_keys = batch["owner"].to_numpy()[rows]
    return _bundle_by_hash(
        hashes, buckets, keys, doc_keys, positions, is_indexed=np.ones(len(keys), bool)
    )


def _bundle_by_hash(
    hashes: np.ndarray,
    buckets: int,
    keys: np.ndarray,
    doc_keys: np.ndarray,
    positions: np.ndarray,
    is_indexed: np.ndarray,
) -> pa.RecordBatch:
    """Bundle records into hash buckets. `marks` stores twice the position, plus 1 if indexed.

    Hot keys are salted to prevent common passages from causing skew. Their records already match
    within the batch, so they go to a bucket chosen with a per-batch salt. One representative per hot
    key is also sent to the unsalted bucket.
    """
    sorted_hashes = np.sort(hashes)
    hot_hashes = sorted_hashes[_HOT_KEY_THRESHOLD:][
        sorted_hashes[_HOT_KEY_THRESHOLD:] == sorted_hashes[:-_HOT_KEY_THRESHOLD]
    ]
    is_hot = pc.is_in(hashes, pa.array(hot_hashes)).to_numpy(zero_copy_only=False)
    representatives = np.flatnonzero(is_hot)[
        np.unique(hashes[is_hot], return_index=True)[1]
    ]
    salt = doc_keys[:1].view(np.uint64) >> 32
    bucket_hashes = np.concatenate(
        [(hashes >> 32) + is_hot * salt, hashes[representatives] >> 32]
    )
    marks = (2 * positions + (is_indexed | is_hot)).astype(np.uint32)
    doc_keys, keys, marks = (
        np.append(values, values[representatives]) for values in (doc_keys, keys, marks)
    )
    return bundle_records(bucket_hashes % buckets, doc_keys, keys=keys, marks=marks)


def _matched_spans(
    bundles: DataFrame, buckets: int, key_type: type, length: int
) -> DataFrame:
    """Return merged `spans` per `owner`, covering `length` words from each matching record.

    A record matches if its key is indexed and occurs more than once.
    """

    def find_matches(bucket: pa.Table) -> pa.Table:
        keys = unbundle(bucket, "keys", key_type)
        marks = unbundle(bucket, "marks", np.uint32)
        key_indices = pc.index_in(keys, pa.array(keys[marks & 1 == 1]))
        candidates = (
            pc.indices_nonzero(key_indices.is_valid()).to_numpy().view(np.int64)
        )
        key_indices = key_indices.drop_null().to_numpy()
        doc_keys, positions = _select_owner_positions(
            bucket, marks >> 1, candidates[np.bincount(key_indices)[key_indices] > 1]
        )
        return pa.table(bundle_records(doc_keys % buckets, doc_keys, places=positions))

    def merge_spans(bucket: pa.Table) -> pa.Table:
        doc_keys, positions = _select_owner_positions(
            bucket, unbundle(bucket, "places", np.int32), slice(None)
        )
        span_offsets = run_offsets(
            run_start_mask(doc_keys) | (np.diff(positions, prepend=0) > length)
        )
        endpoints = [
            positions[span_offsets[:-1]],
            positions[span_offsets[1:] - 1] + length,
        ]
        spans = pa.StructArray.from_arrays(endpoints, ["start", "end"])
        doc_keys = doc_keys[span_offsets[:-1]]
        doc_offsets = run_offsets(run_start_mask(doc_keys))
        return pa.table(
            {
                "owner": doc_keys[doc_offsets[:-1]],
                "spans": list_array(spans, doc_offsets),
            }
        )

    matches = apply_per_bucket(bundles, buckets, find_matches, bundle_schema("places"))
    return apply_per_bucket(
        matches, buckets, merge_spans, f"owner long, spans {_SPANS_TYPE}"
    )


def _select_owner_positions(
    bundles: pa.Table, positions: np.ndarray, selection: np.ndarray | slice
) -> tuple[np.ndarray, np.ndarray]:
    """Return the selected records' document keys and positions, sorted and deduplicated as pairs."""
    doc_keys, run_lengths = owner_runs(bundles)
    doc_keys, doc_indices = np.unique(doc_keys, return_inverse=True)
    pairs = np.sort(
        np.repeat(doc_indices, run_lengths)[selection] << 32 | positions[selection]
    )
    pairs = pairs[run_start_mask(pairs)]
    return doc_keys[pairs >> 32], pairs.astype(np.int32)


def _flatten_spans(spans: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start and end of every span."""
    starts, ends = (field.to_numpy() for field in spans.flatten().flatten())
    return spans.value_parent_indices().to_numpy(), starts, ends


def _remove_spans(texts: pa.Array, spans: pa.Array) -> dict[str, object]:
    words = Words(texts)
    rows, starts, ends = _flatten_spans(spans)
    word_starts = np.append(words.starts, len(words.data))
    byte_starts = word_starts[words.bounds[rows] + starts]
    byte_ends = np.minimum(
        word_starts[words.bounds[rows] + ends], words.byte_bounds[rows + 1]
    )
    # Runs of kept and removed bytes alternate.
    run_lengths = np.diff(
        np.column_stack([byte_starts, byte_ends]).ravel(),
        prepend=0,
        append=len(words.data),
    )
    kept_bytes = words.data[
        np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    ]

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(rows, values, len(texts)).astype(np.int64)

    return {
        "n_words": words.counts,
        "n_removed": sum_per_text(ends - starts),
        "removed_spans": spans,
        "kept_text": binary_array(
            kept_bytes,
            words.byte_bounds
            - lengths_to_offsets(sum_per_text(byte_ends - byte_starts)),
        ),
    }
