"""Split a batch of texts into words, stored as flat arrays."""

from functools import cached_property

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from marketlake.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    flat_bytes,
    concat_ranges,
)

# Word separators: space, and the control characters from tab to carriage return.
SEPARATOR = r"[\x20\x09-\x0D]"


def is_word_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not separators."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


class Words:
    """Word offsets for a batch: word `i` is `data[starts[i]:ends[i]]`; `bounds` groups by text."""

    def __init__(self, texts: pa.Array):
        self.data, self.byte_bounds = flat_bytes(texts)
        self.in_word = is_word_byte(self.data)
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = self.in_word[1:] & self.in_word[:-1]
        continues_word[self.byte_bounds] = False
        self.starts = np.flatnonzero(self.in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(self.in_word & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)
        self.counts = np.diff(self.bounds)

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        words = binary_array(
            self.data[self.in_word], lengths_to_offsets(self.ends - self.starts)
        )
        return words.dictionary_encode()

    @property
    def ids(self) -> np.ndarray:
        """The dictionary id of each word, unique per distinct word. Only valid in this batch."""
        return self._encoded.indices.to_numpy()

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, stable across batches."""
        distinct = self._encoded.dictionary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxh3_64_intdigest, distinct), np.uint64, len(distinct))[
            self.ids
        ]

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first-word index and text index of each `width`-word n-gram within a text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.bounds[:-1], counts), np.repeat(
            np.arange(len(counts)), counts
        )
