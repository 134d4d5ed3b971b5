"""Segment-level tokenization with caching, so that each distinct segment is encoded only once.

A segment is the text between two boundaries that no token can cross; in prose, roughly a word.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marketlake.llm.arrays import binary_array, flat_bytes
from marketlake.llm.batches import iter_batch_slices

ID_TYPE = np.dtype("<u4")
# Every call scans the whole cache, so pass about this many bytes of text to amortize the cost.
ENCODE_SLICE_BYTES = 2**21
_CACHE_BYTES = 24 * 2**20
_NEW_BYTES_PER_CALL = 2**16
_EMPTY_BINARY_ARRAY = pa.array([], pa.binary())


class SegmentEncoder:
    """Encodes texts as token ids, using a size-limited cache of encoded segments.

    `split_table[a, b]` indicates whether a text may be split between bytes `a` and `b`. `encode`
    takes an array of segments and returns their token ids and per-segment offsets.
    """

    def __init__(
        self,
        split_table: np.ndarray,
        encode: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
    ):
        self._cuts = split_table.ravel()
        self._encode = encode
        self._segments = self._ids = _EMPTY_BINARY_ARRAY

    def segment_bounds(
        self, data: np.ndarray, text_offsets: Sequence[int]
    ) -> np.ndarray:
        """Return the byte offsets of all segment boundaries in the concatenated texts."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._cuts.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode the texts and return the flattened token ids with per-text offsets."""
        data, text_offsets = flat_bytes(texts)
        segment_offsets = self.segment_bounds(data, text_offsets)
        segments = binary_array(data, segment_offsets).dictionary_encode()
        encoded = self._look_up(segments.dictionary).cast(pa.large_binary())
        ids, id_offsets = flat_bytes(encoded.take(segments.indices))
        first_segments = np.searchsorted(segment_offsets, text_offsets)
        return ids.view(ID_TYPE), id_offsets[first_segments] // ID_TYPE.itemsize

    def _look_up(self, unique_segments: pa.Array) -> pa.Array:
        if self._segments.nbytes + self._ids.nbytes > _CACHE_BYTES:
            self._segments = self._ids = _EMPTY_BINARY_ARRAY
        input_indices = pc.index_in(self._segments, unique_segments)
        cache_indices = np.full(len(unique_segments), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            input_indices.is_valid()
        )
        misses = unique_segments.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._segments) + np.arange(len(misses))
        encoded = (
            self._encode(misses[chunk])
            for chunk in iter_batch_slices(misses, _NEW_BYTES_PER_CALL)
        )
        new_entries = (
            binary_array(ids.astype(ID_TYPE), offsets) for ids, offsets in encoded
        )
        self._ids = pa.concat_arrays([self._ids, *new_entries])
        self._segments = pa.concat_arrays([self._segments, misses])
        return self._ids.take(cache_indices)
