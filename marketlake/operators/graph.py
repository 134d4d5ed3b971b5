"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of steps
grows logarithmically with component size, and no step collects a component or a node's
neighbours in a single task. Between steps, edges are contracted locally within each Arrow
batch to shorten paths.
"""

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.kernels import local_connected_components
from marketlake.operators.joins import prepare_join_side
from marketlake.sources.scratch import materialize_as_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the minimum node in its connected component.

    `edges` must have two string columns. Nodes that are their own root are omitted.
    """
    current_edges = edges.toDF("node", "root").where(F.col("node") != F.col("root"))
    while True:
        current_edges = materialize_as_table(
            _contract_edges(current_edges.distinct()).distinct()
        )
        if _is_star_forest(current_edges):
            return current_edges
        current_edges = _small_star(_large_star(current_edges))


def with_component(df: DataFrame, node_column: str, components: DataFrame) -> DataFrame:
    """Add the component `root` and `size` for `node_column`, using `connected_components` output."""
    sizes = components.groupBy("root").agg((F.count("*") + 1).alias("size"))
    return (
        df.join(components.withColumnRenamed("node", node_column), node_column, "left")
        .withColumn("root", F.coalesce("root", node_column))
        .join(prepare_join_side(sizes), "root", "left")
        .fillna({"size": 1})
    )


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Replace each batch's edges with edges from every node to a smaller root."""

    def contract_batches(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            nodes, roots = local_connected_components(
                batch["node"].to_numpy(), batch["root"].to_numpy()
            )
            yield pd.DataFrame({"node": nodes, "root": roots})[nodes != roots]

    return edges.mapInPandas(contract_batches, "node string, root string")


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum root of its current root."""
    next_roots = prepare_join_side(
        _min_root_per_node(edges).withColumnRenamed("node", "root")
    )
    joined = edges.join(next_roots, "root", "left")
    return joined.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum root, and connect its other roots to that root."""
    node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = edges.join(prepare_join_side(_min_root_per_node(edges)), "node")
    return joined.select(node.alias("node"), F.col("least").alias("root"))


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one outgoing edge and roots have none."""
    endpoints = edges.select(F.posexplode(F.array("node", "root")).alias("end", "name"))
    out_degree = F.count_if(F.col("end") == 0)
    root_flag = F.max("end")
    return (
        endpoints.groupBy("name")
        .agg((out_degree + root_flag > 1).alias("open"))
        .where("open")
        .isEmpty()
    )
