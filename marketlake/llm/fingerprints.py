"""Order MinHash: fingerprints sensitive to edit distance, not just content overlap.

See Marçais et al., "Locality-sensitive hashing for the edit distance" (2019). A text's k-mers are
numbered by occurrence so that duplicates count. For each of several random permutations, the
smallest few are selected, sorted by text position and hashed as a tuple. Two texts match on a tuple
only if they contain those k-mers in the same order.

The permutations are rotations of a single hash ring. Each is uniform, and all share one sort.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.arrays import (
    code_points,
    list_array,
    run_start_mask,
    mix64,
    window_hashes,
)
from marketlake.llm.batches import make_kernel_udf, sanitized_text

# A sort key packs a hash into the high 32 bits and the k-mer's position into the low 32 bits.
_POSITION_MASK = np.uint64(2**32 - 1)
_HASH_MASK = ~_POSITION_MASK


@dataclass(frozen=True)
class OrderMinHash:
    """Order MinHash sketch with `size` tuples, each of `tuple_length` k-mers of `k` code points."""

    k: int = 8
    tuple_length: int = 2
    size: int = 64

    def __post_init__(self):
        if min(self.k - 1, self.tuple_length, self.size) < 1:
            raise ValueError("k must be at least 2, tuple_length and size at least 1")

    def signatures(self, texts: list[str]) -> np.ndarray:
        """Return one row of `size` 32-bit tuple hashes for each text."""
        # Pad both ends with a sentinel outside the Unicode range so even empty text has k-mers.
        padding = np.full(self.k - 1, 0x110000, np.uint64)
        origins = (np.arange(self.size, dtype=np.uint64) * 2**32 // self.size) << 32
        offsets = np.arange(self.tuple_length)
        tuples = np.empty((len(texts), self.size, self.tuple_length), np.uint64)
        for row, text in enumerate(texts):
            kmers = window_hashes(
                np.concatenate([padding, code_points(text), padding]), self.k
            )
            ring = _hash_sorted_positions(kmers)
            min_keys = ring.take(
                ring.searchsorted(origins)[:, None] + offsets, mode="wrap"
            )
            tuples[row] = kmers[np.sort(min_keys & _POSITION_MASK)]
        hashes = origins
        for offset in offsets:
            hashes = mix64(hashes + tuples[:, :, offset])
        return (hashes >> 32).astype(np.uint32)


def with_fingerprint(
    docs: DataFrame,
    sketch: OrderMinHash = OrderMinHash(),
    text: str = "text",
    output: str = "fingerprint",
) -> DataFrame:
    """Add a fingerprint of each full text as an array of `sketch.size` integers.

    The fingerprint depends only on the text, so identical texts and duplicate rows get the same
    one. Null text is treated as empty, and empty text has its own fingerprint. Texts are never
    truncated and need about 50 bytes of memory per code point. No shuffle is required. Empty input
    produces empty output. Other columns pass through, but one named `output` is overwritten.
    """

    def compute_signatures(texts: pa.Array) -> dict[str, object]:
        hashes = sketch.signatures(texts.to_pylist()).view(np.int32).ravel()
        return {"hashes": list_array(hashes, np.arange(len(texts) + 1) * sketch.size)}

    signature = make_kernel_udf(docs, compute_signatures, "hashes array<int>")(
        sanitized_text(docs, text)
    )
    return docs.withColumn(output, signature["hashes"])


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching tuple hashes: 1 for identical texts, near 0 if unrelated."""
    matches = F.array_remove(F.zip_with(left, right, lambda a, b: a == b), False)
    return F.size(matches) / F.size(left)


def as_hex(fingerprint: Column) -> Column:
    """Encode a fingerprint as a hex string with eight digits per tuple."""
    digits = F.transform(
        fingerprint, lambda x: F.substring(F.hex(x.cast("long") + 2**33), -8, 8)
    )
    return F.lower(F.array_join(digits, ""))


def _hash_sorted_positions(kmers: np.ndarray) -> np.ndarray:
    """Return packed (hash, position) keys, sorted by the hash of k-mer and occurrence number."""
    positions = np.arange(len(kmers), dtype=np.uint64)
    keys = np.sort(kmers & _HASH_MASK | positions)
    kmer_hashes = keys & _HASH_MASK
    occurrence = positions - np.maximum.accumulate(
        positions * run_start_mask(kmer_hashes)
    )
    return np.sort(mix64(kmer_hashes | occurrence) & _HASH_MASK | keys & _POSITION_MASK)
