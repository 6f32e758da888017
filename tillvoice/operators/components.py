"""Connected components by iterative graph contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (2020). Each
iteration ranks the nodes by a newly seeded hash and labels each with a nearby low-ranked node. The
graph shrinks by a constant factor, so even a long path needs a logarithmic number of iterations.

A leaf (a node with one neighbour) inherits that neighbour's label. Most nodes in real graphs are
leaves, so the lookup tables stay small, and all of a hub's leaves are pruned in one iteration.
"""

from contextlib import ExitStack

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from tillvoice.operators.joins import skew_join
from tillvoice.sources.workspace import materialize, materialized


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` in columns `a` and `b` of `edges`, with its `component`.

    A component is identified by an arbitrary member node. To include an isolated node, give it a
    self-loop. Nodes must not be null.
    """
    with ExitStack() as stack:
        distinct_edges = stack.enter_context(materialized(_deduplicate_edges(edges)))
        return materialize(_compute_components(distinct_edges, stack, seed=0))


def _compute_components(edges: DataFrame, stack: ExitStack, seed: int) -> DataFrame:
    """Compute components recursively. The result is valid until `stack` releases its tables."""
    nodes = stack.enter_context(materialized(_find_min_neighbours(edges, seed)))
    labels = stack.enter_context(
        materialized(_assign_labels(nodes.where("is_inner"), seed))
    )
    with ExitStack() as nested_stack:
        contracted = nested_stack.enter_context(
            materialized(_contract_edges(edges, labels))
        )
        if not contracted.isEmpty():
            merged = _with_node_label(
                labels,
                "component",
                _compute_components(contracted, nested_stack, seed + 1),
            )
            relabelled = merged.select(
                "node", coalesce("name", "component").alias("name")
            )
            labels = stack.enter_context(materialized(relabelled))

    representative = when(col("is_inner"), col("node")).otherwise(col("neighbour"))
    # A node with no inner representative is either isolated or part of a two-node component.
    component = coalesce("name", least("node", "neighbour")).alias("component")
    return _with_node_label(
        nodes.withColumn("leader", representative), "leader", labels
    ).select("node", component)


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _hash_rank(column: str, seed: int) -> Column:
    return struct(xxhash64(lit(seed), column).alias("rank"), col(column).alias("node"))


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    symmetric_edges = (
        edges.select("a", "b").union(edges.select("b", "a")).toDF("node", "neighbour")
    )
    neighbour = when(col("node") != col("neighbour"), _hash_rank("neighbour", seed))
    return symmetric_edges.groupBy("node").agg(
        F.min(neighbour)["node"].alias("neighbour"),
        (count(neighbour) > 1).alias("is_inner"),
    )


def _assign_labels(inner_nodes: DataFrame, seed: int) -> DataFrame:
    """Label each inner node with the lower-ranked of its minimum neighbour and that neighbour's."""
    one_hop = inner_nodes.select("node", "neighbour")
    # Leaves are not in the table; the second hop from a leaf returns to the original node.
    two_hop = _with_node_label(one_hop, "neighbour", one_hop).withColumn(
        "name", coalesce("name", "node")
    )
    min_rank = least(_hash_rank("neighbour", seed), _hash_rank("name", seed))
    return two_hop.select("node", min_rank["node"].alias("component"))


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Relabel the edges between inner nodes, dropping self-loops and duplicates."""
    labelled = edges
    for endpoint in "a", "b":
        labelled = _with_node_label(
            labelled, endpoint, labels, "inner", edges
        ).withColumnRenamed("name", f"of_{endpoint}")
    return _deduplicate_edges(
        labelled.select("of_a", "of_b").toDF("a", "b").where("a != b")
    )


def _with_node_label(
    df: DataFrame,
    column: str,
    labels: DataFrame,
    how: str = "left",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join the (node, label) pairs in `labels` on `column`, adding the label as `name`."""
    lookup = labels.toDF(column, "name")
    return skew_join(
        df, lookup, on=column, spread_by=df.columns, how=how, keys_like=keys_like
    )
