"""The segmentation lattice of a SentencePiece vocabulary over a text, in the max-plus semiring.

A path segments the text into pieces, and the encoding is the maximum-weight path. In a unigram
model, a piece's weight is its score. In a BPE model, the weight is 0 if applying the merges to the
previous piece and this one reproduces the same two pieces, and negative infinity otherwise. That
leaves exactly one path, the BPE encoding; see Berglund and van der Merwe, "Formalizing BPE
tokenization" (2023).
"""

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from marketlake.llm.arrays import lengths_to_offsets, code_points, flat_bytes
from marketlake.llm.max_plus import Transfer, boundary_states, combine_transfers
from marketlake.llm.piece_merges import MergeRules
from marketlake.llm.segments import SegmentEncoder

_SPACE_MARK = "▁"
_BOUNDARY_SENTINEL = 0x110000
_SYMBOL_BITS = 21
# A Viterbi pass takes one step per character, so longer texts are processed as a batch of blocks.
_BLOCK_LENGTH = 128


class PieceLattice:
    """A vocabulary with byte fallback and without user-defined pieces, from a `.model` file."""

    def __init__(self, content: bytes):
        self._model = model = SentencePieceProcessor(model_proto=content)
        ids = range(model.vocab_size())
        self._unknown = model.unk_id()
        self._byte_ids = np.array([i for i in ids if model.is_byte(i)], np.int32)
        if len(self._byte_ids) != 256:
            raise ValueError("only models with byte fallback can encode every text")
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        piece_texts = [model.id_to_piece(i).replace(_SPACE_MARK, " ") for i in ids]
        self._pieces = [
            "" if any(check(i) for check in special_checks) else piece_texts[i]
            for i in ids
        ]
        self._score_of = {
            piece: model.get_score(i) for i, piece in enumerate(self._pieces) if piece
        }
        min_score = min(self._score_of.values())
        self._scores = np.array(
            [self._score_of.get(piece, min_score - 10) for piece in self._pieces]
        )
        self._lengths = np.array([len(piece) or 1 for piece in self._pieces])
        self.longest = int(self._lengths.max())
        self._merges = (
            None if _is_unigram(model) else MergeRules(self._pieces, self._scores)
        )
        self._build_trie()

        surfaces = [piece.encode() for piece in self._pieces]
        # Text can be split at any character boundary, unless a piece contains the byte pair there.
        can_split = np.tile(np.arange(256) & 0xC0 != 0x80, (256, 1))
        for surface in surfaces:
            for pair in zip(surface, surface[1:]):
                can_split[pair] = False
        self.encode = SegmentEncoder(can_split, self._best_paths)
        for byte, i in enumerate(self._byte_ids):
            surfaces[i] = bytes([byte])
        surfaces[self._unknown] = model.decode([self._unknown]).encode()
        self._surfaces = pa.array(surfaces, pa.large_binary())

    def normalize(self, text: str) -> str:
        """Apply the model's normalization. `encode` and `transfer` expect normalized text."""
        return self._model.normalize(text).replace(_SPACE_MARK, " ")

    def transfer(self, left_context: str, chunk: str, right_context: str) -> Transfer:
        """Return a chunk's best weight for each entry and exit state pair, up to a constant."""
        # All paths converge at segment boundaries, so interior segments only add that constant.
        data = chunk.encode()
        offsets = self.encode.segment_bounds(
            np.frombuffer(data, np.uint8), [0, len(data)]
        )
        outer_segments = (
            [data[: offsets[1]], data[offsets[-2] :]] if len(offsets) > 2 else [data]
        )
        symbols = code_points(
            left_context + b"".join(outer_segments).decode() + right_context
        )
        if len(outer_segments) == 2:
            symbols = np.insert(
                symbols,
                len(left_context) + len(outer_segments[0].decode()),
                _BOUNDARY_SENTINEL,
            )
        return combine_transfers(
            self._stretches(
                symbols, len(left_context), len(symbols) - len(right_context)
            )
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode each row of ids. Unknown ids and invalid UTF-8 become replacement characters."""
        ids = np.where((ids >= 0) & (ids < len(self._pieces)), ids, self._unknown)
        data, byte_offsets = flat_bytes(self._surfaces.take(ids))
        starts = byte_offsets[offsets[:-1]]
        ends = byte_offsets[offsets[1:]]
        if self.normalize("a") == " a":
            non_empty = np.flatnonzero(ends > starts)
            first_ids = ids[
                np.searchsorted(byte_offsets, starts[non_empty], "right") - 1
            ]
            starts[non_empty] += np.array(
                [self._pieces[i].startswith(" ") for i in first_ids], bool
            )
        return [
            str(data[start:end], "utf-8", "replace") for start, end in zip(starts, ends)
        ]

    def _build_trie(self) -> None:
        """Build the sorted (node, symbol) transitions, their targets and each node's piece id."""
        nodes, transitions = {"": 0}, []
        for piece in self._score_of:
            for end in range(1, len(piece) + 1):
                if piece[:end] not in nodes:
                    nodes[piece[:end]] = len(nodes)
                    transitions.append(
                        nodes[piece[: end - 1]] << _SYMBOL_BITS | ord(piece[end - 1])
                    )
        piece_to_id = {piece: i for i, piece in enumerate(self._pieces)}
        self._steps, self._targets = np.sort(transitions), np.argsort(transitions) + 1
        self._node_pieces = np.array(
            [piece_to_id.get(prefix, -1) for prefix in nodes], np.int32
        )

    def _edges(self, symbols: np.ndarray) -> np.ndarray:
        """Return lattice edges: `edges[pos, n]` is the piece of length `n + 1` at `pos`, or -1."""
        edges = np.full((len(symbols), self.longest), -1, np.int32)
        positions = np.arange(len(symbols))
        nodes = np.zeros(len(symbols), np.int64)
        symbols = np.append(symbols.astype(np.int64), _BOUNDARY_SENTINEL)
        for depth in range(self.longest):
            transitions = nodes << _SYMBOL_BITS | symbols[positions + depth]
            indices = np.searchsorted(self._steps, transitions)
            matched = np.flatnonzero(
                self._steps.take(indices, mode="clip") == transitions
            )
            positions = positions[matched]
            nodes = self._targets[indices[matched]]
            edges[positions, depth] = self._node_pieces[nodes]
        edges[edges[:, 0] < 0, 0] = self._unknown
        return edges

    def _sweep(
        self,
        edges: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
        prev_pieces: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run vectorized Viterbi passes, each over the pieces that begin in its [start, stop).

        For pass `i` and position `pos`, the best weight and last piece are at `origins[i] + pos`.
        """
        offsets = lengths_to_offsets(np.maximum(stops - starts, 0) + self.longest)
        weights = np.full(offsets[-1], -np.inf)
        last_pieces = np.full(offsets[-1], -1, np.int32)
        weights[offsets[:-1]], last_pieces[offsets[:-1]] = 0, prev_pieces
        positions = starts
        cells = offsets[:-1]
        remaining = stops - starts
        while len(active := np.flatnonzero(remaining > 0)):
            positions = positions[active]
            cells = cells[active]
            remaining = remaining[active]
            passes, spans = np.nonzero(edges[positions] >= 0)
            pieces = edges[positions[passes], spans]
            source = cells[passes]
            candidate_weights = weights[source] + self._weights(
                last_pieces[source], pieces
            )
            improved = np.flatnonzero(candidate_weights > weights[source + spans + 1])
            target = (source + spans + 1)[improved]
            weights[target], last_pieces[target] = (
                candidate_weights[improved],
                pieces[improved],
            )
            positions = positions + 1
            cells = cells + 1
            remaining = remaining - 1
        return weights, last_pieces, offsets[:-1] - starts

    def _states(self, edges: np.ndarray, boundary: int) -> list[tuple[int, int, int]]:
        """Return each possible state at a block boundary, with its piece id."""
        preceding_edges = edges[max(boundary - self.longest, 0) : boundary][::-1]
        lookbacks, spans = np.nonzero(np.triu(preceding_edges >= 0))
        return list(
            zip(lookbacks + 1, spans - lookbacks, preceding_edges[lookbacks, spans])
        ) or [(0, 0, self._unknown)]

    def _stretches(self, symbols: np.ndarray, begin: int, end: int) -> list[Transfer]:
        """Return the transfer matrix of each block between `begin` and `end`."""
        edges = self._edges(symbols)
        boundaries = np.array(
            [begin, *range(begin + _BLOCK_LENGTH, end, _BLOCK_LENGTH), end]
        )
        entry_states = [
            (n, *state)
            for n, boundary in enumerate(boundaries[:-1])
            for state in self._states(edges, boundary)
        ]
        block_ids, chars_before, chars_after, pieces = np.array(entry_states).T
        starts = boundaries[block_ids] + chars_after
        stops = boundaries[block_ids + 1]
        weights, last_pieces, origins = self._sweep(edges, starts, stops, pieces)

        ends = stops[:, None] + np.arange(self.longest)
        is_reachable = (ends >= starts[:, None]) & (
            weights[origins[:, None] + ends] > -np.inf
        )
        passes, overhangs = np.nonzero(is_reachable)
        cells = origins[passes] + ends[is_reachable]
        states = (
            chars_before[passes],
            chars_after[passes],
            self._lengths[last_pieces[cells]] - overhangs,
            overhangs,
        )
        entries = list(zip(*(values.tolist() for values in (*states, weights[cells]))))
        offsets = np.searchsorted(block_ids[passes], np.arange(len(boundaries)))
        return [entries[start:stop] for start, stop in zip(offsets, offsets[1:])]

    def _inner_ends(self, symbols: np.ndarray) -> np.ndarray:
        """Return piece end positions on the best path, spaced about one block apart."""
        states = boundary_states(self._stretches(symbols, 0, len(symbols)))
        return np.array(
            [
                n * _BLOCK_LENGTH + chars_after
                for n, (_, chars_after) in enumerate(states, 1)
            ]
        )

    def _best_paths(self, segments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of the best path through each segment, and their offsets."""
        data, byte_offsets = flat_bytes(segments)
        is_lead_byte = data & 0xC0 != 0x80
        char_offsets = lengths_to_offsets(is_lead_byte)[byte_offsets]
        symbols = np.insert(
            code_points(str(data, "utf-8")), char_offsets[1:], _BOUNDARY_SENTINEL
        )
        starts = char_offsets[:-1] + np.arange(len(segments))
        positions = starts + np.diff(char_offsets)
        long_segments = np.flatnonzero(positions - starts > _BLOCK_LENGTH)
        split_points = [
            starts[i] + self._inner_ends(symbols[starts[i] : positions[i]])
            for i in long_segments
        ]
        starts, positions = (
            np.sort(np.concatenate([endpoints, *split_points]))
            for endpoints in (starts, positions)
        )
        _, last_pieces, origins = self._sweep(
            self._edges(symbols), starts, positions, self._unknown
        )

        path_pieces = np.full(len(symbols), -1, np.int32)
        while len(active := np.flatnonzero(positions > starts)):
            positions, starts, origins = (
                positions[active],
                starts[active],
                origins[active],
            )
            pieces = last_pieces[origins + positions]
            positions = positions - self._lengths[pieces]
            path_pieces[positions] = pieces
        # Emit each piece id at its first byte. Unknown characters fall back to one id per byte.
        ids = path_pieces[symbols != _BOUNDARY_SENTINEL][np.cumsum(is_lead_byte) - 1]
        ids = np.where(
            ids == self._unknown, self._byte_ids[data], np.where(is_lead_byte, ids, -1)
        )
        return ids[ids >= 0], lengths_to_offsets(ids >= 0)[byte_offsets]

    def _weights(self, prev_pieces: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        if self._merges is None:
            return self._scores[pieces]
        pairs = pa.array(
            prev_pieces.clip(0).astype(np.int64) << 32 | pieces
        ).dictionary_encode()
        allowed = self._merges.allow(*np.divmod(pairs.dictionary.to_numpy(), 2**32))
        return np.where(allowed, 0, -np.inf)[pairs.indices.to_numpy()]


def _is_unigram(model: SentencePieceProcessor) -> bool:
    """Detect a unigram model by its n-best support, as SentencePiece does not expose the type."""
    try:
        return bool(model.nbest_encode_as_ids("a", 1))
    except RuntimeError:
        return False
