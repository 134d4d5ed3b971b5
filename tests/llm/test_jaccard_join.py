"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from itertools import combinations
from random import Random

import numpy as np
import pytest

from marketlake.llm.jaccard_join import drop_near_duplicates, jaccard_join
from marketlake.llm.token_groups import Member, TokenGroup, group_similar_members
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    sorted_tuples,
    with_extra_columns,
    split_words,
)


def brute_force_components(rows, width, percent):
    def get_shingles(text):
        words = split_words((text or "").encode().lower().decode())
        starts = range(max(len(words) - width + 1, bool(words)))
        return {tuple(words[start : start + width]) for start in starts}

    shingle_sets = [get_shingles(text) for _, text in rows]
    components = [{node} for node in range(len(rows))]
    degrees = [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            for node in (merged := components[a] | components[b]):
                components[node] = merged
    for (doc_id, _), shingles, component, degree in zip(
        rows, shingle_sets, components, degrees
    ):
        ids = [rows[node][0] for node in component if rows[node][0] is not None]
        yield doc_id, len(shingles), min(ids, default=None), degree


def make_near_duplicate_corpus():
    """Generate clusters, chains and texts sharing a long passage, many near the Jaccard threshold."""
    rng = Random(11)

    def apply_random_edits(text, num_edits):
        words = text.split()
        for _ in range(num_edits):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randrange(2)] = [
                f"e{rng.randrange(9)}"
            ] * rng.randrange(2)
        return " ".join(words)

    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A b",
        "a B",
        "a b a",
        "É",
        "é",
        *[random_text(1, 120)] * 30,
    ]
    texts += [
        apply_random_edits(random_text(1, 120), rng.randrange(7)) for _ in range(90)
    ]
    texts += [
        apply_random_edits(random_text(seed // 3, 40 + seed // 3), seed % 3)
        for seed in range(30, 150)
    ]
    texts += [
        f"{random_text(2, 100)} {random_text(500 + i, i // 2)}" for i in range(40)
    ]
    texts += [
        " ".join(random_text(3, 400).split()[start : start + 100])
        for start in range(0, 300, 4)
    ]
    texts += [random_text(4, 140_000), apply_random_edits(random_text(4, 140_000), 50)]
    ids = rng.sample(range(-500, 500), len(texts))
    edge_case_rows = [
        (None, random_text(1, 120)),
        (None, "alone"),
        (2**63 - 1, "A b"),
        (-(2**63), "x"),
    ]
    return [
        *zip(ids, texts),
        *edge_case_rows,
        (777, "one id"),
        (777, "one id"),
        (777, random_text(2, 100)),
    ]


@pytest.mark.parametrize(("width", "percent", "group_size"), [(3, 90, 7), (5, 80, 256)])
def test_degrees_and_components_match_brute_force(spark, width, percent, group_size):
    rows = make_near_duplicate_corpus()
    result = jaccard_join(make_documents_df(spark, rows), width, percent, group_size)
    assert sorted_tuples(result.collect()) == sorted_tuples(
        brute_force_components(rows, width, percent)
    )


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    # These texts have 80 and 100 shingles, so their similarity is exactly at the threshold.
    shorter = random_text(1, 84)
    longer = random_text(1, 104)
    rows = [
        (5, shorter),
        (3, longer),
        (3, longer),
        (None, shorter),
        (7, random_text(2, 83)),
    ]
    rows += [(8, random_text(2, 104)), (9, None), (10, None), (None, "no id")]
    docs = with_extra_columns(make_documents_df(spark, rows), "node", "row", "root")
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted_tuples(deduplicated_df.collect()) == sorted_tuples(
        (*row, *["mine"] * 5) for row in [rows[1], *rows[4:]]
    )


def test_member_with_many_unshared_tokens_has_no_probe_tokens():
    group = TokenGroup.of([Member("a", 1, np.arange(100))])
    assert group.probes(np.arange(6, 100), 90).tolist() == []
    assert group.probes(np.arange(4, 100), 90).tolist() == [4, 5]


def test_groups_respect_max_size_and_contain_only_similar_sets():
    members = [Member(str(n), 1, np.arange(10) + 100 * (n > 4)) for n in range(7)]
    assert [len(group) for group in group_similar_members(members, 3)] == [3, 2, 2]
