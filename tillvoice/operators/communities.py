"""Community detection on a weighted graph by parallel agglomerative clustering.

In each iteration every cluster selects its highest-affinity neighbour, if any, and the clusters
connected by those edges are merged, as in Bateni et al., "Affinity clustering" (2017). The number
of participating clusters at least halves, so few iterations are needed. Each cluster selects only
one target, so a rare node cannot bridge two communities. Nodes and edges remain DataFrames
throughout, and high-degree nodes are salted in every join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    least,
    posexplode,
    sqrt,
    struct,
)

from tillvoice.operators.components import connected_components
from tillvoice.operators.joins import skew_join
from tillvoice.operators.skew import KeysLike, Sample
from tillvoice.sources.workspace import IterationMaterializer

# The square root of a count has a standard deviation of about 0.5, so this is a 3.5-sigma margin.
_DOUBT = 1.75


def count_word_co_occurrences(documents: DataFrame, reach: int) -> DataFrame:
    """Count co-occurrences of words `a` and `b` within `reach` positions, emitting both orders.

    The context window has a fixed size, so the cost is linear in the length of `words`.
    """
    pairs = (
        documents.select("words", posexplode("words").alias("place", "a"))
        .select("a", explode(F.slice("words", col("place") + 2, reach)).alias("b"))
        .groupBy(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .count()
    )
    symmetric_pairs = array(
        struct("a", "b"), struct(col("b").alias("a"), col("a").alias("b"))
    )
    return pairs.select(inline(symmetric_pairs), "count")


def detect_communities(
    edges: DataFrame, min_lift: float, background: int = 0
) -> DataFrame:
    """Return each non-singleton `node` and its `community`, identified by one of its members.

    Args:
        edges: the `count` of each pair of nodes `a` and `b`, in both directions.
        min_lift: the minimum ratio of observed to expected edge count for two clusters to merge.
            Uses a lower confidence bound on the observed count. The expected count accounts for
            each cluster's frequency.
        background: the number of observations that produced no edge, added to the total when
            computing expected counts.
    """
    edge_store = IterationMaterializer()
    target_store = IterationMaterializer()
    member_store = IterationMaterializer()
    edges = edge_store.store(edges)
    total = (edges.select(F.sum("count")).first()[0] or 0) + background
    members = edges.select(col("a").alias("node"), col("a").alias("community")).limit(0)
    while not (
        targets := target_store.store(_find_merge_targets(edges, total, min_lift))
    ).isEmpty():
        components = connected_components(targets)
        relabelled = _relabel_merged(members, "community", components)
        members = member_store.store(relabelled.union(components).distinct())
        sample = Sample(edges)
        edges = _relabel_merged(
            _relabel_merged(edges, "a", components, sample), "b", components, sample
        )
        edges = edge_store.store(
            edges.groupBy("a", "b").agg(F.sum("count").alias("count"))
        )
    return members


def _find_merge_targets(edges: DataFrame, total: int, min_lift: float) -> DataFrame:
    """Return the highest-lift neighbour `b` of each cluster `a`, if any reaches `min_lift`."""
    degrees = edges.groupBy("a").agg(F.sum("count").cast("double"))
    pairs = edges.where((col("a") != col("b")) & (sqrt("count") > _DOUBT))
    sample = Sample(edges)
    for endpoint, other in "ab", "ba":
        endpoint_degrees = degrees.toDF(endpoint, f"degree_{endpoint}")
        pairs = skew_join(
            pairs,
            endpoint_degrees,
            on=endpoint,
            spread_by=other,
            how="inner",
            keys_like=sample,
        )
    lift = (sqrt("count") - _DOUBT) ** 2 * total / (col("degree_a") * col("degree_b"))
    best_target = F.max(struct(lift, "b"))["b"].alias("b")
    return pairs.where(lift >= min_lift).groupBy("a").agg(best_target)


def _relabel_merged(
    df: DataFrame, column: str, components: DataFrame, keys_like: KeysLike = None
) -> DataFrame:
    labels = components.toDF(column, "merged")
    joined = skew_join(df, labels, on=column, spread_by=df.columns, keys_like=keys_like)
    return joined.withColumn(column, coalesce("merged", column)).select(*df.columns)
