"""SentencePiece encoding, using a max-plus parallel scan, and decoding.

Large documents are split into fixed-length chunks, regardless of token boundaries, and distributed
across the cluster. Each chunk yields a transfer matrix holding the best path weight from every
start state to every end state. Max-plus matrix multiplication is associative, so a tree reduction
finds the boundary states on the document's best path. Once its start and end states are known, each
chunk is backtraced independently.

Single-chunk documents have no inner boundaries to resolve and are backtraced without a shuffle.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.arrays import lengths_to_offsets, list_array
from marketlake.llm.batches import (
    quoted_column,
    columns_except,
    checkpoint_and_release_shuffles,
    sanitized_text,
    with_kernel_columns,
)
from marketlake.llm.max_plus import boundary_states
from marketlake.llm.piece_lattice import PieceLattice
from marketlake.llm.vocabularies import default_path, broadcast_tokenizer

BroadcastLattice = Callable[[], PieceLattice]

_MIN_CHUNK_CHARS = 64
_BATCH_BYTES = 2**20


def encode_pieces(
    docs: DataFrame,
    model_path: str | None = None,
    chunk_chars: int = 16_384,
    text: str = "text",
) -> DataFrame:
    """Replace the text column with an `ids` column of SentencePiece token ids.

    The result does not depend on `chunk_chars`. Null or empty text produces no ids, and control
    strings such as `</s>` are treated as ordinary text. Each input row produces one output row,
    including duplicates. Text is never truncated. Empty input produces empty output. Other columns
    are preserved unless an output column has the same name.
    """
    if chunk_chars < _MIN_CHUNK_CHARS:
        raise ValueError(f"chunk_chars must be at least {_MIN_CHUNK_CHARS}")
    lattice = _broadcast_lattice(docs, model_path)
    passthrough = F.struct(*columns_except(docs, [text, "ids"]))
    input_df = docs.select(
        passthrough.alias("row"), sanitized_text(docs, text).alias("text")
    )
    needs_chunking = F.octet_length("text") > chunk_chars
    unchunked = _backtrace(
        input_df.filter(~needs_chunking), F.col("text"), lattice, normalize=True
    )
    chunked = _encode_in_chunks(input_df.filter(needs_chunking), lattice, chunk_chars)
    return unchunked.select("row.*", "ids").union(chunked.select("row.*", "ids"))


def decode_pieces(
    encoded: DataFrame,
    model_path: str | None = None,
    ids: str = "ids",
    output: str = "text",
) -> DataFrame:
    """Add a column with the text decoded from each row's token ids.

    The result matches the original text up to the model's normalization; U+2581 always decodes to a
    space. Null or empty id lists decode to an empty string, control ids are skipped, and
    out-of-vocabulary ids decode to the unknown-piece marker. No shuffle is needed. Empty input
    produces empty output. Other columns are preserved unless an output column has the same name.
    """
    lattice = _broadcast_lattice(encoded, model_path)

    def decode_batch(id_lists: pa.Array) -> dict[str, object]:
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        return {
            output: lattice().decode(
                id_lists.flatten().fill_null(-1).to_numpy(), offsets
            )
        }

    return with_kernel_columns(
        encoded, decode_batch, [quoted_column(encoded, ids)], f"`{output}` string"
    )


def _broadcast_lattice(df: DataFrame, model_path: str | None) -> BroadcastLattice:
    return broadcast_tokenizer(
        df.sparkSession, model_path or default_path("piece_bpe_32k.model"), PieceLattice
    )


def _encode_in_chunks(
    df: DataFrame, lattice: BroadcastLattice, chunk_chars: int
) -> DataFrame:
    def compute_transfer_matrices(*columns: pa.Array) -> dict[str, object]:
        keys = list(zip(*(column.to_pylist() for column in columns)))
        matrix_by_key = {
            key: lattice().transfer(key[1], key[0], key[2]) for key in set(keys)
        }
        return {"transfer": [matrix_by_key[key] for key in keys]}

    def compute_overhangs(doc_transfers: pa.Array) -> dict[str, object]:
        states = map(boundary_states, doc_transfers.to_pylist())
        overhangs = (
            [0, *(after for _, after in doc_states), 0] for doc_states in states
        )
        return {"overhangs": [list(zip(lengths, lengths[1:])) for lengths in overhangs]}

    # Checkpoint to make the generated document ids stable before any shuffle depends on them.
    chunks = checkpoint_and_release_shuffles(
        _split_into_chunks(df, lattice, chunk_chars)
    )
    repartitioned = chunks.repartition("doc", "chunk")
    input_cols = [F.col("core"), F.col("before"), F.col("after")]
    ordered_transfers = F.sort_array(F.collect_list(F.struct("chunk", "transfer")))[
        "transfer"
    ]
    matrices = (
        with_kernel_columns(
            repartitioned,
            compute_transfer_matrices,
            input_cols,
            "transfer array<array<double>>",
        )
        .groupBy("doc")
        .agg(ordered_transfers.alias("transfers"))
    )
    doc_overhangs = with_kernel_columns(
        matrices, compute_overhangs, [F.col("transfers")], "overhangs array<array<int>>"
    )
    chunk_overhangs = checkpoint_and_release_shuffles(
        doc_overhangs.select(
            "doc", F.posexplode("overhangs").alias("chunk", "overhang")
        )
    )

    # Each chunk encodes the pieces that start in it: from the entry piece's end to the exit piece's.
    entry_overhang = F.col("overhang")[0]
    exit_overhang = F.col("overhang")[1]
    aligned_text = F.substr(
        F.concat("core", F.left("after", exit_overhang)), entry_overhang + 1
    )
    ids = F.flatten(F.sort_array(F.collect_list(F.struct("chunk", "ids")))["ids"])
    encoded_chunks = _backtrace(
        chunks.join(chunk_overhangs, ["doc", "chunk"]),
        aligned_text,
        lattice,
        normalize=False,
    )
    return encoded_chunks.groupBy("doc").agg(
        F.first("row", ignorenulls=True).alias("row"), ids.alias("ids")
    )


def _split_into_chunks(
    df: DataFrame, lattice: BroadcastLattice, chunk_chars: int
) -> DataFrame:
    """Return one row per `doc` and `chunk`, with its `core` text and `before` and `after` context.

    Only the first chunk of each document carries the passthrough `row` struct.
    """

    def split_text(text: str) -> list[tuple[str, str, str]]:
        context_chars = lattice().longest
        step = max(chunk_chars, context_chars)
        return [
            (
                text[max(start - context_chars, 0) : start],
                text[start : start + step],
                text[start + step : start + step + context_chars],
            )
            for start in range(0, len(text) or 1, step)
        ]

    def split_batch(texts: pa.Array) -> dict[str, object]:
        return {
            "parts": [
                split_text(lattice().normalize(text)) for text in texts.to_pylist()
            ]
        }

    schema = "parts array<struct<before: string, core: string, after: string>>"
    return (
        with_kernel_columns(df, split_batch, [F.col("text")], schema)
        .withColumn("doc", F.monotonically_increasing_id())
        .select("doc", "row", F.posexplode("parts").alias("chunk", "part"))
        .select(
            "doc",
            "chunk",
            "part.*",
            F.when(F.col("chunk") == 0, F.col("row")).alias("row"),
        )
    )


def _backtrace(
    df: DataFrame, text: Column, lattice: BroadcastLattice, normalize: bool
) -> DataFrame:
    """Add an `ids` column with the token ids on the best lattice path through `text`."""

    def encode_batch(texts: pa.Array) -> dict[str, object]:
        if normalize:
            texts = pa.array(map(lattice().normalize, texts.to_pylist()), pa.string())
        ids, offsets = lattice().encode(texts)
        return {"ids": list_array(ids.view(np.int32), offsets)}

    return with_kernel_columns(
        df, encode_batch, [text], "ids array<int>", limit=_BATCH_BYTES
    )
