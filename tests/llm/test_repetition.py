"""Test the repetition rules against brute-force n-gram counts."""

from collections import Counter
from random import Random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from marketlake.llm.repetition import with_repetition_checks, suffix_array
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    with_extra_columns,
    split_words,
)


def repeated_ngram_positions(words, width):
    ngrams = [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
    counts = Counter(ngrams)
    return {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(width)
    }


def reference_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_ngram_positions(words, 8)),
        "longest_repeat": next(
            n
            for n in range(len(words) + 1)
            if not repeated_ngram_positions(words, n + 1)
        ),
        "covered_chars": sum(len(words[i]) for i in repeated_ngram_positions(words, 5)),
    }


@given(st.lists(st.integers(1, 3), max_size=60))
@settings(deadline=None, database=None)
def test_suffix_array_and_lcp_match_naive_suffix_sort(symbols):
    symbols = [*symbols, 0]
    order, lcp = suffix_array(np.array(symbols))
    assert order.tolist() == sorted(range(len(symbols)), key=lambda i: symbols[i:])
    for left, right, prefix_length in zip(order, order[1:], lcp):
        assert (
            symbols[left : left + prefix_length]
            == symbols[right : right + prefix_length]
        )
        assert symbols[left + prefix_length] != symbols[right + prefix_length]


def test_metrics_match_brute_force_ngram_counts(spark):
    rng = Random(3)
    fragments = ["a ", "é ", "b\n", "\n", " \n", "a b a b é a ", "## "]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=size)) for size in range(60)),
    ]
    rows = with_repetition_checks(
        make_documents_df(spark, [*enumerate(texts)] * 2)
    ).collect()
    assert len(rows) == 2 * len(texts)
    for row in rows:
        expected = reference_metrics(row.text)
        assert {name: row[name] for name in expected} == expected
        span_positions = [
            i for start, end in row.repeat_spans for i in range(start, end)
        ]
        assert span_positions == sorted(
            repeated_ngram_positions(split_words(row.text), 5)
        )


def test_rules_at_threshold_boundaries(spark):
    def make_text_with_repeat(repeat_length, filler_length):
        return f"{random_text(1, repeat_length)} between {random_text(1, repeat_length)} {random_text(2, filler_length - 1)}"

    cases = [
        (random_text(1, 19), True, False),
        (random_text(1, 20), False, True),
        (
            " ".join(
                word.ljust(7, "x") for word in make_text_with_repeat(15, 70).split()
            ),
            False,
            True,
        ),
        (make_text_with_repeat(15, 69), True, False),
        (make_text_with_repeat(7, 10), False, False),
        (make_text_with_repeat(200, 3000), False, True),
        (make_text_with_repeat(201, 3000), False, False),
    ]
    result = with_repetition_checks(
        make_documents_df(spark, ((None, text) for text, *_ in cases))
    )
    assert [
        tuple(row) for row in result.select("text", "base_failed", "kept").collect()
    ] == cases


def test_long_text_is_checked_without_truncation(spark):
    text = f"{random_text(1, 150_000, 10**9)} {'again ' * 100_000}"
    row = (
        with_repetition_checks(make_documents_df(spark, [(1, text)]))
        .drop("text")
        .first()
    )
    assert (row.n_words, row.n_repeat_words, row.longest_repeat) == (
        250_000,
        100_000,
        99_999,
    )


def test_overwrites_conflicting_columns_and_preserves_others(spark):
    docs = with_extra_columns(
        make_documents_df(spark, [(1, "a b")]), "n_words", "KEPT", "col"
    )
    row = with_repetition_checks(docs).first().asDict()
    assert (row["n_words"], row["kept"], row["col"], row["a.b"]) == (
        2,
        False,
        "mine",
        "mine",
    )
    assert with_repetition_checks(docs.limit(0)).count() == 0
