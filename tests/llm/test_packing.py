"""Test sequence packing against the tokenizer and a reference best-two-fit implementation."""

from collections import defaultdict
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from marketlake.llm.packing import assemble_sequences, best_two_fit, pack_documents
from marketlake.llm.vocabularies import default_path, load_tokenizer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    sorted_tuples,
    with_extra_columns,
)

EDGE_CASE_FRAGMENTS = [*"ab Z9.,'\n\t 　\x85é語🙂", "'s", "  ", "<|endoftext|>", " the"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_path("byte_bpe_50k.json"))


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    reference = Tokenizer.from_file(default_path(request.param))
    return reference, load_tokenizer(reference.to_str().encode())


def reference_best_two_fit(lengths, capacity):
    remaining, bins = sorted(lengths, reverse=True), []
    while remaining:
        current_bin = []
        for length in list(remaining):
            if sum(current_bin) + length <= capacity:
                current_bin.append(length)
                remaining.remove(length)
        gap = capacity - sum(current_bin[:-1])
        pairs = [
            pair
            for pair in combinations(remaining, 2)
            if current_bin[-1] < sum(pair) <= gap
        ]
        if len(current_bin) > 1 and pairs:
            remaining = sorted([*remaining, current_bin.pop()], reverse=True)
            for length in max(pairs, key=lambda pair: (sum(pair), min(pair))):
                current_bin.append(length)
                remaining.remove(length)
        bins.append(current_bin)
    return bins


def packed_bin_contents(lengths, capacity):
    bins = defaultdict(list)
    for bin_id, offset, length in sorted(
        zip(*best_two_fit(np.array(lengths), capacity), lengths)
    ):
        assert offset == sum(bins[bin_id])
        bins[bin_id].append(length)
    return list(bins.values())


@given(st.lists(st.integers(1, 30), min_size=1, max_size=40))
@settings(deadline=None, database=None)
def test_bins_match_reference_implementation(lengths):
    assert packed_bin_contents(lengths, 30) == reference_best_two_fit(lengths, 30)


def test_pair_swap_uses_fewer_bins_than_greedy_packing():
    assert packed_bin_contents([4, 4, 3, 3, 3, 3], 10) == [[4, 3, 3], [4, 3, 3]]


@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join), min_size=1
    )
)
@settings(deadline=None, database=None)
def test_segmented_encoding_matches_reference_tokenizer(encoders, texts):
    reference, encode_segmented = encoders
    ids, offsets = encode_segmented(pa.array(texts))
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_pieces_reconstruct_documents_and_fill_sequences_without_gaps(spark, tokenizer):
    texts = [*EDGE_CASE_TEXTS, " a" * 63, " a" * 64, " a" * 127, random_text(0, 30_000)]
    texts += [random_text(seed, seed % 30) for seed in range(400)]
    docs = with_extra_columns(
        make_documents_df(spark, enumerate(texts)), "pool", "ids", "length"
    )
    pieces = pack_documents(docs, capacity=64, pool_bytes=80_000).collect()

    for doc_id, text in enumerate(texts):
        doc_pieces = sorted(
            (row for row in pieces if row.doc_id == doc_id), key=lambda row: row.piece
        )
        ids = np.frombuffer(b"".join(row.ids for row in doc_pieces), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert [row.length for row in doc_pieces] == [(len(ids) - 1) % 64 + 1] + [
            64
        ] * (len(doc_pieces) - 1)
        assert [row.start for row in doc_pieces] == [
            0,
            *accumulate(row.length for row in doc_pieces),
        ][:-1]

    sequence_lengths = defaultdict(int)
    for row in sorted(pieces, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) == 64
    assert len(sequence_lengths) <= 1.01 * sum(sequence_lengths.values()) / 64

    repacked_df = pack_documents(docs.repartition(3), capacity=64, pool_bytes=80_000)
    assert sorted_tuples(repacked_df.collect()) == sorted_tuples(pieces)


def test_packs_documents_with_null_and_duplicate_ids(spark, tokenizer):
    pieces_df = pack_documents(
        make_documents_df(spark, [(None, "a"), (1, "b"), (1, "b"), (2, None)])
    )
    [sequence] = assemble_sequences(pieces_df).collect()
    a, b = map(tokenizer.token_to_id, "ab")
    assert np.frombuffer(sequence.ids, "<u4").tolist() == [b, 0, b, 0, a, 0, 0]
    assert (sequence.doc_ids, sequence.offsets, sequence.length) == (
        [1, 1, None, 2],
        [0, 2, 4, 6],
        7,
    )
