"""Test SentencePiece encoding against the sentencepiece library and with round trips."""

import struct
from itertools import product
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from marketlake.llm.max_plus import boundary_states
from marketlake.llm.piece_lattice import PieceLattice
from marketlake.llm.sentence_pieces import decode_pieces, encode_pieces
from marketlake.llm.vocabularies import default_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    sorted_tuples,
    with_extra_columns,
)

EDGE_CASE_FRAGMENTS = [
    *"abc =-\n語🙂▁",
    "    ",
    "aaaa",
    "====",
    "tion",
    "inter",
    " the",
    "</s>",
    "<0x41>",
]
TEXTS = st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), min_size=1, max_size=60).map(
    "".join
)


def unigram_model() -> bytes:
    """Build a unigram model protobuf field by field, with synthetic pieces and scores."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def serialize_piece(text, score, piece_type):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([24, piece_type]),
        )

    rng = Random(2)
    piece_texts = (
        "".join(chars)
        for size in (1, 2, 3, 4)
        for chars in product("abc▁", repeat=size)
    )
    normal_pieces = [
        serialize_piece(text, -rng.randrange(1, 4000) / 128, 1) for text in piece_texts
    ]
    byte_pieces = [serialize_piece(f"<0x{byte:02X}>", 0, 6) for byte in range(256)]
    unigram_with_fallback = b"\x18\x01\x98\x02\x01"
    preserve_whitespace = b"\x20\x00"
    specs = encode_field(2, unigram_with_fallback) + encode_field(
        3, preserve_whitespace
    )
    return b"".join(
        [serialize_piece("<unk>", 0, 2), *byte_pieces, *normal_pieces, specs]
    )


@pytest.fixture(scope="module")
def bpe_model():
    return Path(default_path("piece_bpe_32k.model")).read_bytes()


@pytest.fixture(scope="module", params=["bpe", "unigram"])
def models(request, bpe_model):
    model_proto = bpe_model if request.param == "bpe" else unigram_model()
    return SentencePieceProcessor(model_proto=model_proto), PieceLattice(model_proto)


@given(text=TEXTS | st.text())
@settings(deadline=None, database=None)
def test_best_path_matches_sentencepiece_encoding(models, text):
    reference, lattice = models
    ids, offsets = lattice.encode(pa.array([lattice.normalize(text)]))
    assert ids.tolist() == reference.encode(text)
    assert lattice.decode(ids, offsets) == [reference.decode(ids.tolist())]


@given(text=TEXTS, step=st.integers(16, 24))
@settings(deadline=None, database=None)
def test_scan_finds_pieces_spanning_chunk_boundaries(models, text, step):
    reference, lattice = models
    normalized = lattice.normalize(text)
    chunk_starts = range(0, len(normalized), step)
    chunks = [
        (normalized[:i][-16:], normalized[i : i + step], normalized[i + step :][:16])
        for i in chunk_starts
    ]
    states = boundary_states([lattice.transfer(*chunk) for chunk in chunks])
    boundaries = [
        0,
        *(
            i + chars_after
            for i, (_, chars_after) in zip(chunk_starts[1:], states, strict=True)
        ),
        len(normalized),
    ]
    ids, _ = lattice.encode(
        pa.array(
            [normalized[start:end] for start, end in zip(boundaries, boundaries[1:])]
        )
    )
    assert ids.tolist() == reference.encode(text)


@pytest.mark.parametrize("length", [127, 128, 129, 255, 256, 3000])
def test_long_text_without_separators_matches_sentencepiece(models, length):
    reference, lattice = models
    texts = ["".join(Random(seed).choices("abc", k=length)) for seed in range(9)] + [
        "a" * length
    ]
    ids, _ = lattice.encode(pa.array(map(lattice.normalize, texts)))
    assert ids.tolist() == [
        piece_id for text in texts for piece_id in reference.encode(text)
    ]


@pytest.mark.parametrize(("chunk_chars", "words"), [(64, 400), (16_384, 60_000)])
def test_document_encoding_matches_sentencepiece_and_round_trips(
    spark, bpe_model, chunk_chars, words
):
    repetitive_texts = [
        "a" * 999,
        " " * 999,
        "ab" * 300 + "=" * 301,
        "語彙🙂" * 200,
        "</s>" * 40,
    ]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *repetitive_texts, random_text(1, words)]),
        *[(None, random_text(2, 50))] * 2,
    ]
    docs = with_extra_columns(
        make_documents_df(spark, rows), "row", "doc", "chunk", "ids"
    )
    result = decode_pieces(encode_pieces(docs, chunk_chars=chunk_chars))
    reference = SentencePieceProcessor(model_proto=bpe_model)
    assert sorted_tuples(
        result.select("doc_id", "ids", "text", "row", "`a.b`").collect()
    ) == sorted_tuples(
        (doc_id, reference.encode(text or ""), text or "", "mine", "mine")
        for doc_id, text in rows
    )


def test_decodes_null_special_and_invalid_ids(spark, bpe_model):
    reference = SentencePieceProcessor(model_proto=bpe_model)
    hello_id, lead_byte_id = reference.piece_to_id(["▁Hello", "<0xC5>"])
    cases = [(None, ""), ([], ""), ([1, hello_id, 2], "Hello"), ([lead_byte_id], "�")]
    cases += [
        ([hello_id, unknown_id], "Hello ⁇ ") for unknown_id in (0, -5, 10**6, None)
    ]
    encoded_df = spark.createDataFrame([(ids,) for ids, _ in cases], "ids array<int>")
    assert sorted_tuples(decode_pieces(encoded_df).collect()) == sorted_tuples(cases)


def test_rejects_model_without_byte_fallback():
    with pytest.raises(ValueError, match="byte fallback"):
        PieceLattice(b"\n\t\n\x05<unk>\x18\x02\n\x05\n\x01a\x18\x01")
