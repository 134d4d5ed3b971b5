"""Shingle sets, and groups of similar sets stored as their union plus a membership bit matrix."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marketlake.functions.kernels import local_connected_components
from marketlake.llm.arrays import lengths_to_offsets, run_start_mask, window_hashes
from marketlake.llm.words import Words

GROUP_FIELDS = """
    nodes array<string>, copies array<long>, sizes array<long>, tokens array<long>, bits binary
"""
_TOKENS_PER_GROUP = 2**17
_TOKENS_PER_PRODUCT = 2**14


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Hash each text's distinct, ASCII-lowercased `width`-word shingles into sorted 64-bit tokens.

    A text with fewer than `width` words yields a single token, and a text with no words yields none.
    """
    words = Words(pc.ascii_lower(texts))
    padding = np.where(words.counts > 0, np.maximum(width - words.counts, 0), 0)
    padded_hashes = np.insert(words.hashes, np.repeat(words.bounds[1:], padding), 0)
    tokens = window_hashes(padded_hashes, width).view(np.int64)
    starts = lengths_to_offsets(words.counts + padding).tolist()
    counts = np.maximum(words.counts + padding - width + 1, 0).tolist()
    sorted_tokens = (
        np.sort(tokens[start : start + count]) for start, count in zip(starts, counts)
    )
    return [values[run_start_mask(values)] for values in sorted_tokens]


class Member(NamedTuple):
    """A distinct shingle set: its first document's node id, its document count and its tokens."""

    node: str
    copies: int
    tokens: np.ndarray


def group_similar_members(
    members: Iterable[Member], max_members: int
) -> Iterator[list[Member]]:
    """Yield size-limited groups of consecutive sets that overlap the first by at least half."""
    group, token_count = [], 0
    for member in members:
        token_count += len(member.tokens)
        is_full = len(group) == max_members or token_count > _TOKENS_PER_GROUP
        if group and (is_full or not _half_shared(group[0].tokens, member.tokens)):
            yield group
            group, token_count = [], len(member.tokens)
        group.append(member)
    if group:
        yield group


@dataclass(frozen=True)
class TokenGroup:
    """A group of sets: `tokens` is their sorted union and `bits` is the packed membership matrix."""

    nodes: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    tokens: np.ndarray
    bits: np.ndarray

    @classmethod
    def of(cls, members: list[Member]) -> Self:
        """Build a group from its members."""
        nodes, copies, token_sets = zip(*members)
        sizes = np.array([len(tokens) for tokens in token_sets])
        union, token_indices = np.unique(
            np.concatenate(token_sets), return_inverse=True
        )
        membership = np.zeros((len(union), len(token_sets)), bool)
        membership[token_indices, np.repeat(np.arange(len(token_sets)), sizes)] = True
        return cls(
            np.array(nodes, object),
            np.array(copies),
            sizes,
            union,
            np.packbits(membership, 1),
        )

    @classmethod
    def from_struct(cls, value: pa.StructScalar) -> Self:
        """Deserialize a group from a struct with the `GROUP_FIELDS` schema."""
        field_names = ("nodes", "copies", "sizes", "tokens")
        arrays = [
            value[name].values.to_numpy(zero_copy_only=False) for name in field_names
        ]
        bits = np.frombuffer(value["bits"].as_buffer(), np.uint8)
        return cls(*arrays, bits.reshape(len(arrays[-1]), -1))

    def to_struct(self) -> dict[str, object]:
        """Serialize the group to a dict that matches the `GROUP_FIELDS` schema."""
        return vars(self) | {"bits": self.bits.tobytes()}

    def probes(self, shared_tokens: np.ndarray, percent: int) -> np.ndarray:
        """Return the group's probe tokens for prefix filtering.

        If a member matches a set of equal or greater size in another group, that group must contain
        at least one probe token. `shared_tokens` lists the tokens that also occur in other groups,
        rarest first. Such a set lacks at most `(100 - percent) / (100 + percent)` of the member's
        tokens, and always lacks the unshared ones.
        """
        membership = self._holders(np.searchsorted(self.tokens, shared_tokens))
        max_missing = self.sizes * (100 - percent) // (100 + percent)
        prefix_lengths = (
            max_missing + 1 - (self.sizes - membership.sum(axis=0, dtype=np.int64))
        )
        is_probe = np.zeros(len(shared_tokens), bool)
        for member in np.flatnonzero(prefix_lengths > 0):
            is_probe[
                np.flatnonzero(membership[:, member])[: prefix_lengths[member]]
            ] = True
        return shared_tokens[is_probe]

    def links(self, other: Self, percent: int) -> np.ndarray:
        """Return a boolean matrix of the member pairs whose Jaccard similarity reaches `percent`.

        A member's overlap with the other group's union is an upper bound on its overlap with any set
        in that group. Members that cannot reach `percent` are pruned, so most groups need no
        pairwise comparison.
        """
        _, *shared_indices = np.intersect1d(
            self.tokens, other.tokens, True, return_indices=True
        )
        left = self._holders(shared_indices[0])
        right = other._holders(shared_indices[1])
        rows = np.flatnonzero(100 * left.sum(axis=0) >= percent * self.sizes)
        columns = np.flatnonzero(100 * right.sum(axis=0) >= percent * other.sizes)
        adjacency = np.zeros((len(self.nodes), len(other.nodes)), bool)
        if len(rows) and len(columns):
            overlap = np.zeros((len(rows), len(columns)), np.int64)
            for start in range(0, len(left), _TOKENS_PER_PRODUCT):
                chunk = slice(start, start + _TOKENS_PER_PRODUCT)
                product = np.matmul(
                    left[chunk, rows].T, right[chunk, columns], dtype=np.float32
                )
                overlap += product.astype(np.int64)
            union_sizes = self.sizes[rows, None] + other.sizes[columns] - overlap
            adjacency[np.ix_(rows, columns)] = 100 * overlap >= percent * union_sizes
        return adjacency

    def roots(self, adjacency: np.ndarray) -> np.ndarray:
        """Return the smallest node id in each member's connected component within the group."""
        ranks = np.argsort(np.argsort(self.nodes))
        _, root_ranks = local_connected_components(
            *(ranks[endpoints] for endpoints in np.nonzero(adjacency))
        )
        return np.sort(self.nodes)[root_ranks[ranks]]

    def _holders(self, token_indices: np.ndarray) -> np.ndarray:
        return np.unpackbits(self.bits[token_indices], axis=1, count=len(self.nodes))


def _half_shared(left: np.ndarray, right: np.ndarray) -> bool:
    return 2 * len(np.intersect1d(left, right, assume_unique=True)) >= max(
        len(left), len(right)
    )
