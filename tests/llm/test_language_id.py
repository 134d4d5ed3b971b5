"""Test language identification on synthetic languages against exact kernel ridge regression."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from marketlake.llm.language_id import (
    TrainingConfig,
    fit_language_model,
    ngram_presence_matrix,
    with_language,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, with_extra_columns

SYLLABLES = {"ka": "ka ki ru mo na", "lé": "lé ou an mo ti", "zy": "zy 語 na ти ou"}


def generate_text(language, seed, num_words=12):
    rng = Random(f"{language}{seed}")
    syllables = SYLLABLES[language].split()
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(num_words))


def make_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "text string, lang string")


def grams(text):
    padded = f" {text.lower()} "
    return {padded[i : i + n] for n in (2, 3, 4) for i in range(len(padded) - n + 1)}


def reference_kernel(left_texts, right_texts):
    left, right = (
        [grams(text) for text in texts] for texts in (left_texts, right_texts)
    )
    return np.array(
        [[len(a & b) / (len(a) * len(b)) ** 0.5 for b in right] for a in left]
    )


EXAMPLES = [
    (generate_text(language, seed), language)
    for language in SYLLABLES
    for seed in range(10)
]


@pytest.fixture(scope="module")
def model(spark):
    ignored_rows = [(None, "ka"), ("123", "digits"), ("no label", None), *EXAMPLES[:5]]
    docs = with_extra_columns(
        make_labelled_df(spark, [*EXAMPLES, *ignored_rows]), "label", "draw", "rank"
    )
    return fit_language_model(docs)


def test_matches_exact_kernel_ridge_regression_when_all_examples_are_landmarks(
    spark, model
):
    train_texts = [text for text, _ in EXAMPLES]
    targets = np.array(
        [[label == language for language in model.languages] for _, label in EXAMPLES]
    )
    dual_coef = np.linalg.solve(
        reference_kernel(train_texts, train_texts)
        + TrainingConfig().ridge * np.eye(len(train_texts)),
        targets,
    )
    texts = [
        f"{generate_text(a, 99).upper()} {generate_text(b, 98, 4)}"
        for a in SYLLABLES
        for b in SYLLABLES
    ]
    scores = (reference_kernel(texts, train_texts) @ dual_coef).clip(0)

    rows = with_language(make_documents_df(spark, enumerate(texts)), model).collect()
    assert [row.lang_pred for row in rows] == [a for a in SYLLABLES for _ in SYLLABLES]
    assert [row.score for row in rows] == pytest.approx(
        scores.max(1) / scores.sum(1), abs=1e-4
    )


def test_edge_case_rows_get_valid_predictions(spark, model):
    texts = [*EDGE_CASE_TEXTS, "12 + 3 🙂", "1 " * 500_000 + generate_text("zy", 1)]
    docs = with_extra_columns(
        make_documents_df(spark, [(None, text) for text in texts] * 2), "score", "lang"
    )
    rows = with_language(docs, model).collect()
    assert rows[: len(texts)] == rows[len(texts) :]
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (
            (row.lang_pred in SYLLABLES)
            if has_letter
            else (row.lang_pred, row.score) == ("und", 0)
        )
        assert 0 <= row.score <= 1
    assert rows[-1].lang_pred == "zy"


def test_learns_rare_language_from_bounded_sample_of_imbalanced_data(spark):
    rows = [(generate_text("ka", seed), "ka") for seed in range(3000)] + EXAMPLES[10:13]
    config = TrainingConfig(examples_per_language=5, landmarks=4)
    models = [
        fit_language_model(make_labelled_df(spark, train_rows), config)
        for train_rows in (rows, rows[::-1])
    ]
    assert models[0].weights == pytest.approx(models[1].weights, abs=1e-6)
    held_out_df = make_labelled_df(
        spark,
        [
            (generate_text(language, -seed), language)
            for language in ("ka", "lé")
            for seed in range(20)
        ],
    )
    assert (
        with_language(held_out_df, models[0]).filter("lang != lang_pred").count() == 0
    )
    with pytest.raises(ValueError, match="more landmarks"):
        fit_language_model(make_labelled_df(spark, rows), TrainingConfig(landmarks=1))


def test_empty_training_set_predicts_undetermined(spark):
    empty_model = fit_language_model(make_labelled_df(spark, []))
    assert with_language(make_documents_df(spark, [(1, "ka")]), empty_model).first()[
        2:
    ] == ("und", 0)


def test_long_text_preserves_ngrams_across_chunk_boundaries():
    texts = [
        f"{'a' * prefix_length}bcdefgh"
        for prefix_length in (4, *range(2**18 - 12, 2**18 + 2))
    ]
    ngrams, offsets = ngram_presence_matrix(pa.array(texts), range(2, 5))
    assert len({part.tobytes() for part in np.split(ngrams, offsets[1:-1])}) == 1


def test_ngrams_do_not_span_texts_in_large_batch():
    texts = [generate_text("ka", seed, seed % 3) for seed in range(2500)]
    _, offsets = ngram_presence_matrix(pa.array(texts), range(2, 5))
    assert np.diff(offsets).tolist() == [len(grams(text)) for text in texts]
