"""Exact Jaccard similarity self-join on word n-grams, using a token-group matrix.

See Li, Yu and Koudas, "LES3: Learning-based exact set similarity search" (2021).

1. Documents with identical token sets are deduplicated into one member. A set with too many unique
   tokens (tokens in no other set) cannot reach the threshold and is pruned before grouping.
2. Sets are sorted by their smallest tokens, which co-locates similar sets, and split into groups
   of bounded size. Each group stores the union of its tokens.
3. The unions form a sparse token-group matrix. A member's rarest tokens select the few candidate
   groups whose overlap with it can reach the threshold.
4. The full union gives an upper bound on that overlap, and only groups that pass are verified.

Document pairs are never materialized as rows: verification yields link counts and a spanning
forest. Counting every link is still quadratic in the size of a cluster of distinct near-duplicates,
but the work is distributed over group pairs. Shingles are compared by 64-bit hashes and sets by
128-bit hashes.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_128_digest

from marketlake.functions.kernels import local_connected_components
from marketlake.llm.arrays import lengths_to_offsets, list_array, run_start_mask
from marketlake.llm.batches import (
    quoted_column,
    estimate_partitions,
    map_batches,
    columns_except,
    checkpoint_and_release_shuffles,
    get_shuffle_partitions,
    sanitized_text,
    with_kernel_columns,
)
from marketlake.llm.bundles import (
    BUNDLE_BATCH_BYTES,
    bundle_records,
    bundle_schema,
    apply_per_bucket,
    owner_runs,
    unbundle,
)
from marketlake.llm.token_groups import (
    GROUP_FIELDS,
    Member,
    TokenGroup,
    shingle_sets,
    group_similar_members,
)
from marketlake.operators.graph import connected_components

_MANY_OWNERS = 0
_SIGN_BIT = -(2**63)
_NULL_ID_SENTINEL = "X" * 16


def jaccard_join(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    group_size: int = 256,
    bucket_bytes: int = 16 * 2**20,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Link documents whose `width`-word shingle sets have Jaccard similarity of at least `percent`.

    Returns one row per input row with `doc_id`, `n_shingles`, `component_id` (the minimum id in its
    connected component) and `n_links` (the number of other documents linked to it, including exact
    duplicates). Ids must be integers. ASCII letters are lowercased, and a text with fewer than
    `width` words is a single shingle. `group_size` and `bucket_bytes` (bytes of text per
    token-counting task) do not affect the result.

    Null texts and texts without words have no links. Texts are never truncated. Repeated rows count
    as exact duplicates. Null ids sort last, so `component_id` is null only if every id in the
    component is null. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    components = _find_components(
        _select_node_texts(docs, doc_id, text), width, percent, group_size, bucket_bytes
    )
    return components.select(
        _id_of(F.col("node")).alias("doc_id"),
        "n_shingles",
        _id_of(F.col("root")).alias("component_id"),
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    group_size: int = 256,
    bucket_bytes: int = 16 * 2**20,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the minimum id in each `jaccard_join` component, with all its columns.

    Ties on id are broken by text hash. Rows with the same id and text are deduplicated. Documents
    without words are never dropped as near-duplicates. Empty input returns an empty DataFrame.
    """
    components = _find_components(
        _select_node_texts(docs, doc_id, text), width, percent, group_size, bucket_bytes
    )
    root_nodes = components.where(F.col("node") == F.col("root")).select("node")
    keyed_docs = docs.select(
        _node_key(docs, doc_id, text).alias("node"),
        F.struct(*columns_except(docs, [])).alias("row"),
    )
    return (
        keyed_docs.dropDuplicates(["node"])
        .join(root_nodes, "node", "left_semi")
        .select("row.*")
    )


def _node_key(docs: DataFrame, doc_id: str, text: str) -> Column:
    """Build a node key from a row's id and text hash. Keys sort in id order."""
    hex_id = F.lpad(
        F.hex(quoted_column(docs, doc_id).cast("long").bitwiseXOR(_SIGN_BIT)), 16, "0"
    )
    return F.concat(
        F.coalesce(hex_id, F.lit(_NULL_ID_SENTINEL)),
        F.hex(F.xxhash64(quoted_column(docs, text))),
    )


def _id_of(node: Column) -> Column:
    hex_id = F.nullif(F.substring(node, 1, 16), F.lit(_NULL_ID_SENTINEL))
    return F.conv(hex_id, 16, -10).cast("long").bitwiseXOR(_SIGN_BIT)


def _select_node_texts(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    return docs.select(
        _node_key(docs, doc_id, text).alias("node"),
        sanitized_text(docs, text).alias("text"),
    )


def _find_components(
    texts: DataFrame, width: int, percent: int, group_size: int, bucket_bytes: int
) -> DataFrame:
    """Return `node`, `n_shingles`, `root` and `n_links` for each row of `texts`."""
    if min(width, percent, group_size) < 1 or percent > 100:
        raise ValueError(
            "width and group_size must be positive, and percent from 1 to 100"
        )

    def compute_fingerprints(text_batch: pa.Array) -> dict[str, object]:
        token_sets = shingle_sets(text_batch, width)
        owner, checksum = _hash_sets(token_sets).T
        return {
            "owner": owner,
            "check": checksum,
            "n_shingles": [len(tokens) for tokens in token_sets],
        }

    schema = "owner long, check long, n_shingles long"
    fingerprints = checkpoint_and_release_shuffles(
        with_kernel_columns(texts, compute_fingerprints, [F.col("text")], schema).drop(
            "text"
        )
    )
    distinct_sets = checkpoint_and_release_shuffles(
        fingerprints.where(F.col("n_shingles") > 0)
        .groupBy("owner", "check", "n_shingles")
        .agg(F.min("node").alias("node"), F.count("*").alias("copies"))
        .join(_unique_token_stats(texts, width, bucket_bytes), "owner", "left")
    )
    is_candidate = 100 * F.nvl("n_private", F.lit(0)) <= (100 - percent) * F.col(
        "n_shingles"
    )
    members = texts.join(distinct_sets.where(is_candidate), "node").dropDuplicates(
        ["node"]
    )
    groups = checkpoint_and_release_shuffles(
        _build_groups(members, width, percent, group_size)
    )
    verified_pairs = checkpoint_and_release_shuffles(
        _verify_candidate_pairs(_find_candidate_pairs(groups, percent), groups, percent)
    )

    set_components = distinct_sets.join(
        _member_links(groups, verified_pairs), "node", "left"
    ).select(
        "owner",
        "check",
        F.coalesce("root", "node").alias("root"),
        (F.coalesce("n_alike", "copies") - 1).alias("n_links"),
    )
    return fingerprints.join(
        checkpoint_and_release_shuffles(set_components), ["owner", "check"], "left"
    ).select(
        "node",
        "n_shingles",
        F.coalesce("root", "node").alias("root"),
        F.nvl("n_links", F.lit(0)).alias("n_links"),
    )


def _hash_sets(token_sets: list[np.ndarray]) -> np.ndarray:
    return np.frombuffer(b"".join(map(xxh3_128_digest, token_sets)), np.int64).reshape(
        -1, 2
    )


def _unique_token_stats(texts: DataFrame, width: int, bucket_bytes: int) -> DataFrame:
    """Count the tokens unique to each distinct set (`n_private`) and find their minimum key.

    A key is the high 32 bits of a token. Key collisions can only lower the count, which is safe.
    """
    num_buckets = max(
        estimate_partitions(texts, bucket_bytes), get_shuffle_partitions(texts)
    )

    def bucket_tokens(batch: pa.RecordBatch) -> pa.RecordBatch:
        """Emit each token once per batch to avoid skew from duplicates and common phrases."""
        token_sets = shingle_sets(batch["text"], width)
        sets_by_owner = dict(zip(_hash_sets(token_sets)[:, 0], token_sets))
        tokens = np.concatenate(list(sets_by_owner.values()))
        owners = np.repeat(
            list(sets_by_owner),
            [len(token_set) for token_set in sets_by_owner.values()],
        )
        distinct_tokens, inverse, counts = np.unique(
            tokens, return_inverse=True, return_counts=True
        )
        is_unique = counts[inverse] == 1
        shared_tokens = distinct_tokens[counts > 1]
        tokens = np.append(tokens[is_unique], shared_tokens)
        owners = np.append(owners[is_unique], np.full(len(shared_tokens), _MANY_OWNERS))
        return bundle_records(
            tokens.astype(np.uint32) % num_buckets,
            owners,
            keys=(tokens >> 32).astype(np.int32),
        )

    def count_unique_tokens(bucket: pa.Table) -> pa.Table:
        owners, run_lengths = owner_runs(bucket)
        owners, owner_indices = np.unique(owners, return_inverse=True)
        pairs = unbundle(bucket, "keys", np.int32).astype(np.int64) << 32 | np.repeat(
            owner_indices, run_lengths
        )
        pairs.sort()
        pairs = pairs[run_start_mask(pairs)]
        is_run_start = run_start_mask(pairs >> 32)
        pairs = pairs[is_run_start & np.append(is_run_start[1:], True)]
        stats = _aggregate_by_owner(
            owners, pairs & 2**32 - 1, None, (pairs >> 32).astype(np.int32)
        )
        owners, counts, min_keys = (
            values[stats[0] != _MANY_OWNERS] for values in stats
        )
        return pa.table(
            bundle_records(
                owners % num_buckets,
                owners,
                counts=counts.astype(np.int32),
                least=min_keys,
            )
        )

    def merge_partial_stats(bucket: pa.Table) -> pa.Table:
        owners, owner_indices = np.unique(
            np.repeat(*owner_runs(bucket)), return_inverse=True
        )
        counts, min_keys = (
            unbundle(bucket, name, np.int32) for name in ("counts", "least")
        )
        return pa.table(
            _aggregate_by_owner(owners, owner_indices, counts, min_keys),
            ["owner", "n_private", "least_private"],
        )

    token_bundles = map_batches(
        texts.select("text"), bucket_tokens, bundle_schema("keys"), BUNDLE_BATCH_BYTES
    )
    partial_stats = apply_per_bucket(
        token_bundles,
        num_buckets,
        count_unique_tokens,
        bundle_schema("counts", "least"),
    )
    return apply_per_bucket(
        partial_stats,
        num_buckets,
        merge_partial_stats,
        "owner long, n_private long, least_private int",
    )


def _aggregate_by_owner(
    owners: np.ndarray,
    owner_indices: np.ndarray,
    counts: np.ndarray | None,
    keys: np.ndarray,
) -> list[np.ndarray]:
    """Group by `owner_indices` and return each owner with its sum of `counts` and minimum key."""
    sums = np.bincount(owner_indices, counts, len(owners)).astype(np.int64)
    min_keys = np.full(len(owners), 2**31 - 1, np.int32)
    np.minimum.at(min_keys, owner_indices, keys)
    return [values[sums > 0] for values in (owners, sums, min_keys)]


def _build_groups(
    members: DataFrame, width: int, percent: int, group_size: int
) -> DataFrame:
    """Return each `group` with its `content` and its members' intra-group `roots` and `n_alike`."""

    def tokenize(text_batch: pa.Array) -> dict[str, object]:
        token_sets = shingle_sets(text_batch, width)
        return {
            "tokens": list_array(
                np.concatenate(token_sets),
                lengths_to_offsets([len(tokens) for tokens in token_sets]),
            )
        }

    def build_group_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        member_stream = (
            Member(node.as_py(), copies.as_py(), tokens.values.to_numpy())
            for batch in batches
            for node, copies, tokens in zip(*batch.columns)
        )
        for group in map(
            TokenGroup.of, group_similar_members(member_stream, group_size)
        ):
            adjacency = group.links(group, percent)
            roots = group.roots(adjacency)
            n_alike = adjacency @ group.copies
            yield {"content": group.to_struct(), "roots": roots, "n_alike": n_alike}

    tokenized = checkpoint_and_release_shuffles(
        with_kernel_columns(
            members, tokenize, [F.col("text")], "tokens array<long>"
        ).drop("text")
    )
    # Skip the smallest token if it is unique to the set, so that similar sets still sort together.
    is_first_unique = F.shiftright(F.get("tokens", 0), 32).eqNullSafe(
        F.col("least_private")
    )
    sort_keys = [F.slice("tokens", 1 + is_first_unique.cast("int"), 8), F.col("node")]
    sorted_members = tokenized.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    schema = f"content struct<{GROUP_FIELDS}>, roots array<string>, n_alike array<long>"
    groups = _map_to_rows(
        sorted_members.select("node", "copies", "tokens"), build_group_rows, schema
    )
    return groups.withColumn("group", F.monotonically_increasing_id())


def _find_candidate_pairs(groups: DataFrame, percent: int) -> DataFrame:
    """Return group pairs (`left` < `right`) where one group contains a probe token of the other."""
    groups_with_sizes = groups.withColumns(
        {"least": F.array_min("content.sizes"), "most": F.array_max("content.sizes")}
    )
    matrix = groups_with_sizes.select(
        "group", "least", "most", F.explode("content.tokens").alias("token")
    )
    token_counts = matrix.groupBy("token").count().where(F.col("count") > 1)
    shared_tokens = checkpoint_and_release_shuffles(
        matrix.join(checkpoint_and_release_shuffles(token_counts), "token")
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("count", "token")))["token"]
    queries = groups_with_sizes.join(
        shared_tokens.groupBy("group").agg(rarest_first.alias("shared")), "group"
    )

    def select_probes(token_lists: pa.Array, contents: pa.Array) -> dict[str, object]:
        pairs = zip(map(TokenGroup.from_struct, contents), token_lists)
        return {
            "probes": [
                group.probes(tokens.values.to_numpy(), percent)
                for group, tokens in pairs
            ]
        }

    input_columns = [F.col("shared"), F.col("content")]
    probes = with_kernel_columns(
        queries, select_probes, input_columns, "probes array<long>"
    ).select(
        F.struct("group", "least", "most").alias("query"),
        F.explode("probes").alias("token"),
    )
    return (
        probes.join(shared_tokens, "token")
        .where(F.col("group") != F.col("query.group"))
        .where(F.col("most") >= F.col("query.least"))
        .where(percent * F.col("least") <= 100 * F.col("query.most"))
        .select(F.least("group", "query.group"), F.greatest("group", "query.group"))
        .toDF("left", "right")
        .distinct()
    )


def _verify_candidate_pairs(
    pairs: DataFrame, groups: DataFrame, percent: int
) -> DataFrame:
    """Return `group`, `n_alike` and root-to-root `edges` for each side of every linked pair."""

    def compare_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        for pair in (pair for batch in batches for pair in zip(*batch.columns)):
            left, right = (TokenGroup.from_struct(side["content"]) for side in pair)
            adjacency = left.links(right, percent)
            if adjacency.any():
                roots = pair[0]["roots"].as_py() + pair[1]["roots"].as_py()
                root_keys, root_indices = np.unique(roots, return_inverse=True)
                rows, columns = np.nonzero(adjacency)
                components = local_connected_components(
                    root_indices[rows], root_indices[len(left.nodes) + columns]
                )
                edges = [
                    root_keys[[node, root]].tolist()
                    for node, root in zip(*components)
                    if node != root
                ]
                left_id, right_id = (side["group"].as_py() for side in pair)
                yield {
                    "group": left_id,
                    "n_alike": adjacency @ right.copies,
                    "edges": edges,
                }
                yield {
                    "group": right_id,
                    "n_alike": left.copies @ adjacency,
                    "edges": [],
                }

    for side in ("left", "right"):
        group_lookup = groups.select("group", F.struct("group", "content", "roots"))
        pairs = pairs.join(group_lookup.toDF(side, f"{side}_group"), side)
    schema = "group long, n_alike array<long>, edges array<array<string>>"
    return _map_to_rows(
        pairs.select("left_group", "right_group"), compare_groups, schema
    )


def _member_links(groups: DataFrame, verified_pairs: DataFrame) -> DataFrame:
    """Return each member `node` with its `root` and `n_alike` (match count, including itself)."""

    def sum_link_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            total += (
                batch["n_alike"]
                .flatten()
                .to_numpy()
                .reshape(len(batch), -1)
                .sum(axis=0)
            )
        yield pa.record_batch({"group": batch["group"][:1], "outside": [total]})

    by_group = verified_pairs.select("group", "n_alike").groupBy("group")
    cross_group_counts = by_group.applyInArrow(
        sum_link_counts, "group long, outside array<long>"
    )
    members = (
        groups.select("group", "content.nodes", "roots", "n_alike")
        .join(cross_group_counts, "group", "left")
        .select(
            F.inline(
                F.arrays_zip("nodes", "roots", "n_alike", F.nvl("outside", F.array()))
            )
        )
        .toDF("member", "node", "inside", "outside")
    )
    edges = verified_pairs.select(F.explode("edges").alias("ends")).selectExpr(
        "ends[0]", "ends[1]"
    )
    return members.join(connected_components(edges), "node", "left").select(
        F.col("member").alias("node"),
        F.coalesce("root", "node").alias("root"),
        (F.col("inside") + F.nvl("outside", F.lit(0))).alias("n_alike"),
    )


def _map_to_rows(
    df: DataFrame, generate_rows: Callable[..., Iterator[dict]], schema: str
) -> DataFrame:
    """Apply a generator that takes a partition's Arrow batches and yields rows as dictionaries."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = generate_rows(batches)
        while chunk := list(islice(rows, 64)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return df.mapInArrow(map_partition, schema)
