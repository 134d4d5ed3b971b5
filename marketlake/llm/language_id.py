"""Language identification by kernel ridge regression with a string kernel.

The kernel is the blended-spectrum presence kernel: the number of distinct character n-grams that
two texts share, over a range of lengths, divided by the geometric mean of their n-gram counts. The
Nyström method restricts the regression to the span of a few landmark texts, so training needs
only fixed-size aggregates. Languages are fitted one-vs-rest.

A text's scores are its kernel values times the dual weights. Premultiplying those weights by the
landmarks' presence matrix reduces inference to one sparse-dense matrix product per batch.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.arrays import (
    lengths_to_offsets,
    code_points,
    list_array,
    row_sums,
    run_start_mask,
    mix64,
)
from marketlake.llm.batches import quoted_column, sanitized_text, with_kernel_columns
from marketlake.sources.scratch import materialize

UNDETERMINED = "und"
LETTER = r"\p{L}"

# Width of an n-gram hash in bits, which also bounds the model size.
_GRAM_BITS = 22
_TEXTS_PER_SORT = 2 ** (32 - _GRAM_BITS) - 1
_CHUNK_CHARS = 2**18


@dataclass(frozen=True)
class TrainingConfig:
    """Kernel hyperparameters and limits on the training sample."""

    gram_lengths: range = range(2, 5)
    examples_per_language: int = 1000
    # Split evenly across languages, so this is also the maximum number of languages.
    landmarks: int = 256
    ridge: float = 0.01


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. `weights` has one row per landmark n-gram and one column per language."""

    languages: tuple[str, ...]
    gram_lengths: range
    grams: np.ndarray
    weights: np.ndarray


def fit_language_model(
    docs: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    text: str = "text",
    label: str = "lang",
) -> LanguageModel:
    """Fit a model on up to `examples_per_language` full texts per language, sampled by hash.

    Rows with a null label or no letters are skipped, and texts are deduplicated within each label.
    If no examples remain, the model has no languages.
    """
    labelled = (
        docs.select(
            quoted_column(docs, label).cast("string"), sanitized_text(docs, text)
        )
        .toDF("label", "text")
        .filter(F.col("label").isNotNull() & F.col("text").rlike(LETTER))
        .withColumn("draw", F.shiftrightunsigned(F.xxhash64("text"), 1))
    )
    counts_df = labelled.groupBy("label").agg(F.approx_count_distinct("draw"))
    label_counts = dict(counts_df.orderBy("label").take(config.landmarks + 1))
    languages = tuple(label_counts)
    if len(languages) > config.landmarks:
        raise ValueError(f"over {config.landmarks} languages need more landmarks")
    if not languages:
        return LanguageModel(
            (), config.gram_lengths, np.empty(0, np.int32), np.empty((0, 0))
        )

    examples = materialize(_sample_examples(labelled, label_counts, config))
    landmarks_df = (
        examples.orderBy("rank", "label").limit(config.landmarks).select("grams")
    )
    landmarks = [value.values.to_numpy() for value in landmarks_df.toArrow()["grams"]]
    kernel = LandmarkKernel(landmarks)
    normal_matrix, rhs = np.hsplit(
        _normal_equations(examples, kernel, languages), [len(landmarks)]
    )

    # Nyström features are the kernel values times `basis`, the inverse square root of the
    # landmark kernel matrix.
    eigenvalues, eigenvectors = np.linalg.eigh(kernel.rows(landmarks))
    above_tolerance = eigenvalues > 1e-8 * eigenvalues.max()
    basis = eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])
    regularized = basis.T @ normal_matrix @ basis + config.ridge * np.eye(
        above_tolerance.sum()
    )
    dual_weights = basis @ np.linalg.solve(regularized, basis.T @ rhs)

    weights = np.zeros((len(kernel.grams), len(languages)))
    for grams, coefficients in zip(landmarks, dual_weights):
        weights[np.searchsorted(kernel.grams, grams)] += coefficients / np.sqrt(
            len(grams)
        )
    return LanguageModel(
        languages, config.gram_lengths, kernel.grams, weights.astype(np.float32)
    )


def with_language(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add `lang_pred` and `score`, the predicted language's share of all positive scores (0 to 1).

    Prediction uses only the text, which is never truncated. Null texts and texts without letters
    get `und` and 0, as do all texts if the model has no languages. Ties go to the first language in
    sort order. Returns one row per input row, including duplicates, without a shuffle. Empty input
    returns an empty DataFrame. Other columns pass through unless an output column overwrites them.
    """
    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    # Out-of-vocabulary n-grams map to an extra row of zero weights.
    gram_to_row = np.full(2**_GRAM_BITS, len(model.grams), np.int32)
    gram_to_row[model.grams] = np.arange(len(model.grams))
    padded_weights = np.pad(model.weights, [(0, 1), (0, 0)])
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (gram_to_row, padded_weights)
    )
    languages = pa.array(model.languages)
    gram_lengths = model.gram_lengths

    def predict(texts: pa.Array) -> dict[str, object]:
        row_lookup, weights = broadcast_model.value
        grams, offsets = ngram_presence_matrix(texts, gram_lengths)
        # Skip normalizing by the text's norm: it scales all scores equally and cancels out.
        scores = row_sums(
            weights.take(row_lookup.take(grams), axis=0), offsets, np.float64
        )
        positive_scores = np.maximum(scores, 0)
        confidence = positive_scores.max(axis=1) / np.maximum(
            positive_scores.sum(axis=1), 1e-30
        )
        has_letter = pc.match_substring_regex(texts, LETTER)
        predictions = languages.take(scores.argmax(axis=1))
        return {
            "lang_pred": pc.if_else(has_letter, predictions, UNDETERMINED),
            "score": pc.if_else(has_letter, confidence.round(6), 0.0),
        }

    schema = "lang_pred string, score double"
    return with_kernel_columns(docs, predict, [sanitized_text(docs, text)], schema)


def ngram_presence_matrix(
    texts: pa.Array, gram_lengths: range
) -> tuple[np.ndarray, np.ndarray]:
    """Return a sparse presence matrix: each text's sorted distinct n-gram hashes, and row offsets.

    Texts are lowercased and space-padded so that the first and last words get word boundaries too.
    """
    padded_texts = [
        f" {text} ".ljust(gram_lengths[0]) for text in pc.utf8_lower(texts).to_pylist()
    ]
    # Process long texts in overlapping chunks and union the n-gram sets.
    stride = _CHUNK_CHARS
    chunk_size = _CHUNK_CHARS + gram_lengths[-1] - 1
    gram_sets = []
    for batch_start in range(0, len(padded_texts), _TEXTS_PER_SORT):
        first_chunks = [
            text[:chunk_size]
            for text in padded_texts[batch_start : batch_start + _TEXTS_PER_SORT]
        ]
        gram_sets += _ngram_sets(first_chunks, gram_lengths)
    for i, text in enumerate(padded_texts):
        for start in range(stride, len(text), stride):
            merged = np.sort(
                np.append(
                    gram_sets[i],
                    _ngram_sets([text[start : start + chunk_size]], gram_lengths),
                )
            )
            gram_sets[i] = merged[run_start_mask(merged)]
    return np.concatenate(gram_sets), lengths_to_offsets(
        [len(grams) for grams in gram_sets]
    )


def _ngram_sets(texts: list[str], gram_lengths: range) -> list[np.ndarray]:
    symbols = code_points("".join(texts))
    key_prefixes = np.arange(len(texts) + 1, dtype=np.uint32) << _GRAM_BITS
    symbol_prefixes = np.repeat(key_prefixes[:-1], [len(text) for text in texts])
    # A key packs the text index and the n-gram hash. N-grams spanning texts get the maximum key.
    hashes = np.ones(len(symbols) + 1, np.uint64)
    keys = []
    for length in range(1, gram_lengths[-1] + 1):
        hashes = mix64(hashes[:-1] + symbols[length - 1 :])
        if length in gram_lengths:
            keys.append(
                symbol_prefixes[: len(hashes)]
                | (hashes >> 64 - _GRAM_BITS).astype(np.uint32)
            )
            keys[-1][
                symbol_prefixes[: len(hashes)] != symbol_prefixes[length - 1 :]
            ] = (2**32 - 1)
    sorted_keys = np.sort(np.concatenate(keys))
    sorted_keys = sorted_keys.compress(run_start_mask(sorted_keys))
    grams = (sorted_keys & 2**_GRAM_BITS - 1).view(np.int32)
    return np.split(grams, np.searchsorted(sorted_keys, key_prefixes[1:]))[:-1]


class LandmarkKernel:
    """The landmarks' bit-packed presence matrix, with one bit per (n-gram, landmark) pair."""

    def __init__(self, landmarks: list[np.ndarray]):
        self.grams = np.unique(np.concatenate(landmarks))
        self._sizes = np.array([len(grams) for grams in landmarks])
        self._bits = np.zeros((len(self.grams), -(-len(landmarks) // 8)), np.uint8)
        for i, grams in enumerate(landmarks):
            self._bits[np.searchsorted(self.grams, grams), i // 8] |= 128 >> i % 8

    def rows(self, gram_sets: list[np.ndarray]) -> np.ndarray:
        """Compute the kernel between each text, given as an n-gram set, and each landmark."""
        rows = np.zeros((len(gram_sets), len(self._sizes)))
        for row, grams in zip(rows, gram_sets):
            indices = np.searchsorted(self.grams, grams)
            matched_indices = indices[self.grams.take(indices, mode="clip") == grams]
            for start in range(0, len(matched_indices), 2**15):
                bits = self._bits[matched_indices[start : start + 2**15]]
                row += np.unpackbits(bits, axis=1, count=len(row)).sum(
                    axis=0, dtype=np.uint16
                )
            row /= np.sqrt(len(grams) * self._sizes)
        return rows


def _sample_examples(
    labelled: DataFrame, label_counts: dict[str, int], config: TrainingConfig
) -> DataFrame:
    """Sample the lowest-hash texts per language. Returns `label`, per-label `rank` and `grams`."""
    # Prefilter using the approximate counts, so only slightly more rows than needed are shuffled.
    oversample_size = 1.25 * config.examples_per_language + 50
    hash_thresholds = F.create_map(
        *(
            F.lit(x)
            for label, n in label_counts.items()
            for x in (label, oversample_size / n * 2**63)
        )
    )
    sample = (
        labelled.filter(F.col("draw") <= hash_thresholds[F.col("label")])
        .dropDuplicates(["label", "draw"])
        .withColumn(
            "rank", F.row_number().over(Window.partitionBy("label").orderBy("draw"))
        )
        .filter(F.col("rank") <= config.examples_per_language)
    )

    def extract_ngrams(texts: pa.Array) -> dict[str, object]:
        return {"grams": list_array(*ngram_presence_matrix(texts, config.gram_lengths))}

    features = with_kernel_columns(
        sample, extract_ngrams, [F.col("text")], "grams array<int>"
    )
    return features.select("label", "rank", "grams")


def _normal_equations(
    examples: DataFrame, kernel: LandmarkKernel, languages: tuple[str, ...]
) -> np.ndarray:
    """Compute `K.T @ [K | Y]` for the examples' kernel matrix `K` and one-hot targets `Y`."""
    broadcast_kernel = examples.sparkSession.sparkContext.broadcast(kernel)

    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kernel_rows = broadcast_kernel.value.rows(
                [value.values.to_numpy() for value in batch["grams"]]
            )
            targets = np.eye(len(languages))[
                pc.index_in(batch["label"], pa.array(languages))
            ]
            product = kernel_rows.T @ np.hstack([kernel_rows, targets])
            yield pa.record_batch(
                {"landmark": np.arange(len(product)), "sums": list(product)}
            )

    def merge_partial_sums(partials: pa.Table) -> pa.Table:
        sums = np.sum(partials["sums"].to_numpy(), axis=0)
        return pa.table({"landmark": partials["landmark"][:1], "sums": [sums]})

    schema = "landmark long, sums array<double>"
    totals = (
        examples.mapInArrow(compute_partial_sums, schema)
        .groupBy("landmark")
        .applyInArrow(merge_partial_sums, schema)
    )
    return np.stack(totals.toArrow().sort_by("landmark")["sums"].to_numpy())
