"""Compact encoding for shuffling one record per word of a corpus, at a few bytes per record.

As individual Spark rows, these records would be several times larger than the text. A bundle packs
all of a batch's records for one bucket into a single row: each field is a raw numeric array, and
the records' document IDs (`owners`) are run-length encoded.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marketlake.llm.arrays import binary_array, flat_bytes, run_offsets, run_start_mask
from marketlake.llm.batches import partition_by_group

# Bytes of text per input batch when building bundles.
BUNDLE_BATCH_BYTES = 2**21


def bundle_schema(*fields: str) -> str:
    """Return the DDL schema for bundles with the given record fields."""
    return ", ".join(
        ["bucket int", *(f"{name} binary" for name in ("owners", "runs", *fields))]
    )


def bundle_records(
    buckets: np.ndarray, doc_ids: np.ndarray, **fields: np.ndarray
) -> pa.RecordBatch:
    """Pack records into one row per non-empty bucket. A document's records should be contiguous."""
    # Downcast because NumPy uses radix sort for small integer types.
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    buckets, doc_ids = buckets[order], doc_ids[order]
    is_bucket_start = run_start_mask(buckets)
    offsets = run_offsets(is_bucket_start)
    doc_offsets = run_offsets(is_bucket_start | run_start_mask(doc_ids))
    bucket_run_offsets = np.searchsorted(doc_offsets, offsets)
    return pa.record_batch(
        {
            "bucket": buckets[offsets[:-1]].astype(np.int32),
            "owners": binary_array(doc_ids[doc_offsets[:-1]], bucket_run_offsets),
            "runs": binary_array(
                np.diff(doc_offsets).astype(np.int32), bucket_run_offsets
            ),
            **{
                name: binary_array(values[order], offsets)
                for name, values in fields.items()
            },
        }
    )


def apply_per_bucket(
    bundles: DataFrame,
    num_buckets: int,
    kernel: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Group bundles by bucket and apply `kernel` to each group."""
    return partition_by_group(bundles, "bucket", num_buckets).applyInArrow(
        kernel, schema
    )


def unbundle(bundles: pa.Table, field: str, dtype: type) -> np.ndarray:
    """Unpack one field from all bundles into a flat array."""
    return np.concatenate(
        [flat_bytes(chunk)[0] for chunk in bundles[field].chunks]
    ).view(dtype)


def owner_runs(bundles: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the document ID and length of each run of records."""
    return unbundle(bundles, "owners", np.int64), unbundle(bundles, "runs", np.int32)
