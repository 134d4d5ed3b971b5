"""Adjacency checks for the pieces of a SentencePiece BPE vocabulary."""

import numpy as np


class MergeRules:
    """Two pieces can be adjacent if applying BPE merges to their characters reproduces both.

    Until a merge crosses their boundary, each piece follows the same merges as it does in
    isolation. It is therefore enough to cache each piece's merge history and interleave the two
    histories, highest score first.
    """

    def __init__(self, pieces: list[str], scores: np.ndarray):
        self._pieces = pieces
        self._scores = scores.tolist()
        self._id_of = {
            piece: piece_id for piece_id, piece in enumerate(pieces) if piece
        }
        merge_scores = {
            self._id_of[piece[:pos]] * len(pieces)
            + self._id_of[piece[pos:]]: self._scores[piece_id]
            for piece, piece_id in self._id_of.items()
            for pos in range(1, len(piece))
            if piece[:pos] in self._id_of and piece[pos:] in self._id_of
        }
        self._joins = np.array(sorted(merge_scores))
        self._join_scores = np.array(
            [merge_scores[pair_key] for pair_key in self._joins.tolist()]
        )
        # Indexed by piece and merge step: the first symbol, last symbol and next merge score.
        self._steps = max(map(len, pieces))
        self._first, self._last = np.zeros((2, len(pieces) * self._steps), np.int64)
        self._next_score = np.full(len(pieces) * self._steps, -np.inf)
        self._is_traced, self._is_formed = np.zeros((2, len(pieces)), bool)

    def allow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each `right` piece may follow its `left` one. Special ids never merge."""
        piece_ids = np.append(left, right)
        for piece_id in set(piece_ids[~self._is_traced[piece_ids]].tolist()):
            self._trace(piece_id)
        allowed = self._is_formed[left] & self._is_formed[right]
        pair_indices = np.flatnonzero(allowed)
        left = left[pair_indices] * self._steps
        right = right[pair_indices] * self._steps
        while len(pair_indices):
            boundary_keys = self._last[left] * len(self._pieces) + self._first[right]
            merge_indices = np.minimum(
                np.searchsorted(self._joins, boundary_keys), len(self._joins) - 1
            )
            boundary_scores = np.where(
                self._joins[merge_indices] == boundary_keys,
                self._join_scores[merge_indices],
                -np.inf,
            )
            # Break score ties in favour of the leftmost merge.
            left_scores = self._next_score[left]
            right_scores = self._next_score[right]
            is_merged = (boundary_scores > left_scores) & (
                boundary_scores >= right_scores
            )
            allowed[pair_indices[is_merged]] = False
            active = np.flatnonzero(
                ~is_merged & (np.maximum(left_scores, right_scores) > -np.inf)
            )
            left = left + (left_scores >= right_scores)
            right = right + (left_scores < right_scores)
            pair_indices = pair_indices[active]
            left = left[active]
            right = right[active]
        return allowed

    def _trace(self, piece_id: int) -> None:
        symbols = list(self._pieces[piece_id]) or [""]
        step = piece_id * self._steps
        while True:
            self._first[step], self._last[step] = (
                self._id_of.get(symbols[i], piece_id) for i in (0, -1)
            )
            merged_ids = (self._id_of.get(a + b) for a, b in zip(symbols, symbols[1:]))
            scores = [
                -np.inf if merged_id is None else self._scores[merged_id]
                for merged_id in merged_ids
            ]
            if (best_score := max(scores, default=-np.inf)) == -np.inf:
                break
            self._next_score[step], pos = best_score, scores.index(best_score)
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
            step += 1
        self._is_traced[piece_id], self._is_formed[piece_id] = True, len(symbols) == 1
