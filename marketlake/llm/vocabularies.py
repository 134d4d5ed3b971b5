"""Locate tokenizer files, broadcast them to executors, and load them once per worker."""

import os
from collections.abc import Callable
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, models, pre_tokenizers
from xxhash import xxh3_128_digest

from marketlake.llm.arrays import binary_array, lengths_to_offsets, flat_bytes
from marketlake.llm.segments import SegmentEncoder

T = TypeVar("T")

_SEGMENTS_PER_CALL = 256
# Holds one tokenizer per Python worker, so its internal cache is reused across tasks.
_tokenizer_cache: dict[bytes, object] = {}


def default_path(name: str) -> str:
    """Return the path of `name` in the directory set by the `TOKENIZER_DIR` env variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(
    spark: SparkSession, path: str, loader: Callable[[bytes], T]
) -> Callable[[], T]:
    """Broadcast a tokenizer file and return a getter that tasks call to load it with `loader`."""
    content = Path(path).read_bytes()
    digest = xxh3_128_digest(content)
    broadcast = spark.sparkContext.broadcast(content)
    return lambda: _load_cached(digest, lambda: loader(broadcast.value))


def load_tokenizer(content: bytes) -> SegmentEncoder:
    """Build an encoder from a `tokenizers` JSON file. The encoder adds no special tokens."""
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # A batch of one skips offset tracking and stays single-threaded, as a Spark task should.
        ids = [
            tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts.cast(pa.string()).to_pylist()
        ]
        id_lists = pa.array(ids, pa.large_list(pa.uint32()))
        return id_lists.values.to_numpy(), id_lists.offsets.to_numpy()

    if not _is_plain_byte_level(tokenizer):
        return SegmentEncoder(np.zeros((256, 256), bool), encode)
    can_split = _safe_split_pairs(tokenizer)
    token_sizes = _token_sizes(tokenizer)

    def encode_concatenated(segments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode segments together where tokens cannot span them, to amortise per-call overhead."""
        data, offsets = flat_bytes(segments)
        is_boundary = np.arange(len(offsets)) % _SEGMENTS_PER_CALL == 0
        is_boundary[1:-1] |= ~can_split[data[offsets[1:-1] - 1], data[offsets[1:-1]]]
        is_boundary[-1] = True
        ids, _ = encode(binary_array(data, offsets[is_boundary]))
        return ids, np.searchsorted(lengths_to_offsets(token_sizes[ids]), offsets)

    return SegmentEncoder(can_split, encode_concatenated)


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    """Check for BPE with the standard byte-level regex and tokens that match the input bytes."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.continuing_subword_prefix or model.end_of_word_suffix or model.dropout
        )
        and None not in map(tokenizer.token_to_id, pre_tokenizer.alphabet())
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
    )


def _safe_split_pairs(tokenizer: Tokenizer) -> np.ndarray:
    """Mark byte pairs that the byte-level regex always splits: before whitespace, after a word."""
    can_split = np.zeros((256, 256), bool)
    space_end_bytes = {
        chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()
    }
    can_split[np.ix_(sorted(set(range(256)) - space_end_bytes), list(b" \n"))] = True
    can_split[np.ix_(range(ord("a"), ord("z") + 1), list(b".,"))] = True
    for token in tokenizer.get_added_tokens_decoder().values():
        token_bytes = list(token.content.encode())
        can_split[token_bytes[:-1], token_bytes[1:]] = False
    return can_split


def _token_sizes(tokenizer: Tokenizer) -> np.ndarray:
    """Return the byte length of each token, indexed by token id."""
    vocabulary = tokenizer.get_vocab()
    sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
    sizes[list(vocabulary.values())] = list(map(len, vocabulary))
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        sizes[token_id] = len(token.content.encode())
    return sizes


def _load_cached(digest: bytes, loader: Callable[[], object]) -> object:
    if digest not in _tokenizer_cache:
        _tokenizer_cache.clear()
        _tokenizer_cache[digest] = loader()
    return _tokenizer_cache[digest]
