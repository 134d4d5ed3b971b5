"""Quality checks that use a suffix array to detect repeated passages within a document.

Suffixes that begin with the same words are adjacent in the suffix array. An interval whose
longest-common-prefix (LCP) values are all at least `n` lists the occurrences of one `n`-word
repeat, and the deepest interval containing a suffix gives the maximal repeat that starts there. The
repeat spans are merged, and the checks limit their coverage and the length of the longest repeat.

Each document is evaluated independently in the task that reads it, so no shuffle is needed.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.arrays import list_array, row_indices, row_sums, run_start_mask
from marketlake.llm.batches import sanitized_text, with_kernel_columns
from marketlake.llm.words import SEPARATOR, Words

_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_METRICS_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    longest_repeat long, covered_chars long, repeat_spans array<struct<start: int, end: int>>
"""


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds that a document must meet to be kept. Lengths are in words."""

    # Base checks: minimum word count, and maximum share of words in repeats of `base_repeat`+ words.
    min_words: int = 20
    base_repeat: int = 8
    max_base_percent: int = 30
    # Limits on the share of word characters in repeats of `min_repeat`+ words, and on repeat length.
    min_repeat: int = 5
    max_covered_percent: int = 30
    max_longest_repeat: int = 200


def with_repetition_checks(
    docs: DataFrame, limits: QualityThresholds = QualityThresholds(), text: str = "text"
) -> DataFrame:
    """Add per-document quality metrics and the `base_failed` and `kept` flags.

    - `n_words`, `word_chars`: number of words and their total length in code points.
    - `n_symbols`: number of characters from the set `#*$%&|<>`.
    - `n_dup_lines`: number of lines that contain a word and duplicate an earlier line.
    - `n_repeat_words`: number of words in repeats of at least `base_repeat` words.
    - `repeat_spans`, `covered_chars`: merged repeats of at least `min_repeat` words, as
      end-exclusive word positions, and the number of code points in their words.
    - `longest_repeat`: length of the longest word sequence that occurs at least twice.

    The first occurrence of a repeat also counts, and occurrences may overlap. Null or empty text
    scores 0 on every metric and fails the base checks. Each input row produces one output row,
    including duplicates. Text is never truncated and needs about 200 bytes of memory per word.
    Empty input produces empty output. Other columns are preserved unless an output column has the
    same name.
    """
    with_metrics = with_kernel_columns(
        docs,
        partial(_compute_metrics, limits),
        [sanitized_text(docs, text)],
        _METRICS_SCHEMA,
    )
    base_failed = (F.col("n_words") < limits.min_words) | (
        100 * F.col("n_repeat_words") > limits.max_base_percent * F.col("n_words")
    )
    is_repetitive = (F.col("longest_repeat") > limits.max_longest_repeat) | (
        100 * F.col("covered_chars") > limits.max_covered_percent * F.col("word_chars")
    )
    return with_metrics.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & ~is_repetitive}
    )


def suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and each suffix's LCP with the next. The last symbol must be unique.

    Uses prefix doubling: step `k` ranks the suffixes by their first `2**k` symbols and sorts only
    those that are still tied. Each LCP is then computed from the per-step ranks by binary lifting.
    """
    size = len(symbols)
    order = np.arange(size)
    tied = np.arange(size)
    keys = symbols
    ranks: list[np.ndarray] = []
    while len(tied):
        key_order = np.argsort(keys)
        order[tied] = suffixes = order[tied][key_order]
        is_run_start = run_start_mask(keys[key_order])
        rank = ranks[-1].copy() if ranks else np.empty(size, np.int32)
        rank[suffixes] = np.maximum.accumulate(np.where(is_run_start, tied, 0))
        tied = tied[~(is_run_start & np.append(is_run_start[1:], True))]
        keys = (
            rank[order[tied]].astype(np.int64) * size
            + rank[order[tied] + 2 ** len(ranks)]
        )
        ranks.append(rank)

    lcp = np.zeros(size - 1, np.int64)
    matching_pairs = np.flatnonzero(~run_start_mask(symbols[order])[1:])
    left = order[matching_pairs]
    right = order[matching_pairs + 1]
    for step in reversed(range(len(ranks) - 1)):
        advance = (ranks[step][left] == ranks[step][right]) * 2**step
        left += advance
        right += advance
    lcp[matching_pairs] = left - order[matching_pairs]
    return order, lcp


def _repeat_lengths(words: Words) -> np.ndarray:
    """Return the length of the longest within-document repeat that starts at each word."""
    # Give each text a disjoint alphabet and a unique sentinel so one suffix array covers the batch.
    symbols = row_indices(words.bounds) * len(words.starts) + words.ids
    symbols = np.insert(symbols, words.bounds[1:], -1 - np.arange(len(words.counts)))
    order, lcp = suffix_array(symbols)
    max_lcp = np.empty(len(symbols), np.int64)
    max_lcp[order] = np.maximum(np.append(lcp, 0), np.append(0, lcp))
    return max_lcp[symbols >= 0]


def _repeat_mask(lengths: np.ndarray, min_length: int) -> np.ndarray:
    """Return a mask of the words covered by a repeat of at least `min_length` words."""
    positions = np.arange(len(lengths))
    return (
        np.maximum.accumulate(np.where(lengths >= min_length, positions + lengths, 0))
        > positions
    )


def _mask_to_spans(mask: np.ndarray, offsets: np.ndarray) -> pa.Array:
    positions = np.flatnonzero(mask)
    rows = np.searchsorted(offsets, positions, "right") - 1
    run_starts = np.flatnonzero(
        run_start_mask(positions - np.arange(len(positions))) | run_start_mask(rows)
    )
    starts = positions[run_starts] - offsets[rows[run_starts]]
    ends = starts + np.diff(run_starts, append=len(positions))
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return list_array(spans, np.searchsorted(positions[run_starts], offsets))


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts, "\n")
    has_words = pc.invert(pc.match_substring_regex(lines.flatten(), f"^{SEPARATOR}*$"))
    line_ids = lines.flatten().filter(has_words).dictionary_encode().indices.to_numpy()
    rows = lines.value_parent_indices().filter(has_words).to_numpy().astype(np.int64)
    row_line_keys = np.sort(rows << 32 | line_ids)
    return np.bincount(
        row_line_keys[~run_start_mask(row_line_keys)] >> 32, minlength=len(texts)
    )


def _compute_metrics(limits: QualityThresholds, texts: pa.Array) -> dict[str, object]:
    words = Words(texts)
    repeat_lengths = _repeat_lengths(words)
    is_covered = _repeat_mask(repeat_lengths, limits.min_repeat)
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, row_indices(words.bounds), repeat_lengths)
    continuation_byte_words = np.searchsorted(
        words.ends, np.flatnonzero(words.data & 0xC0 == 0x80), "right"
    )
    char_counts = (
        words.ends
        - words.starts
        - np.bincount(continuation_byte_words, minlength=len(words.ends))
    )
    symbol_positions = np.flatnonzero(_IS_SYMBOL[words.data])
    return {
        "n_words": words.counts,
        "word_chars": row_sums(char_counts, words.bounds),
        "n_symbols": np.diff(np.searchsorted(symbol_positions, words.byte_bounds)),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": row_sums(
            _repeat_mask(repeat_lengths, limits.base_repeat), words.bounds
        ),
        "longest_repeat": longest_repeat,
        "covered_chars": row_sums(char_counts * is_covered, words.bounds),
        "repeat_spans": _mask_to_spans(is_covered, words.bounds),
    }
