"""Algorithms on an undirected graph given as ``edges``, with one ``a, b, weight`` row per edge.

Each iteration is a join and an aggregation, so high-degree nodes are pre-aggregated like any hot key and adjacency
lists are never collected. Iterations are materialized in the shared checkpoint directory, which keeps query plans
short and tolerates executor loss.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from basketry.operators.skew import join_lookup
from basketry.sources.scratch import materialize, materialize_with_cleanup

ITERATIONS_PER_CHECKPOINT = 5


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions as ``node, other``, followed by the remaining columns."""
    directions = (
        struct(col(src).alias("node"), col(dst).alias("other"))
        for src, dst in (("a", "b"), ("b", "a"))
    )
    return edges.select(inline(array(*directions)), *edges.drop("a", "b").columns)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return materialized ``node, component`` rows, labelling each component with its minimum node id.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), so the number of iterations grows
    logarithmically rather than linearly with the length of the longest path.
    """

    def compute_components() -> DataFrame:
        current_edges = edges.select(
            greatest("a", "b").alias("a"), least("a", "b").alias("b")
        )
        while True:
            current_edges = materialize(_small_star(_large_star(current_edges)))
            if _is_star_forest(current_edges):
                return (
                    symmetrize_edges(current_edges)
                    .select("node", least("node", "other").alias("component"))
                    .distinct()
                )

    return materialize_with_cleanup(edges.sparkSession, compute_components)


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Run weighted PageRank for a fixed number of iterations. Return ``node, degree, strength, score``; scores sum to 1."""
    directed_edges = symmetrize_edges(edges)
    nodes = materialize(
        directed_edges.groupBy("node").agg(
            count("*").alias("degree"), F.sum("weight").alias("strength")
        )
    )
    transition_prob = col("weight") / col("strength")
    transitions = materialize(
        directed_edges.join(nodes, "node").select(
            "node", "other", transition_prob.alias("part")
        )
    )
    uniform_score = 1 / max(nodes.count(), 1)

    scores = nodes.select("node", lit(uniform_score).alias("score"))
    new_score = (1 - damping) * uniform_score + damping * F.sum(
        col("score") * col("part")
    )
    for iteration in range(1, iterations + 1):
        scores = (
            join_lookup(transitions, scores, "node")
            .groupBy(col("other").alias("node"))
            .agg(new_score.alias("score"))
        )
        if iteration % ITERATIONS_PER_CHECKPOINT == 0:
            scores = materialize(scores)
    return nodes.join(scores, "node")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours. Preserves a > b."""
    neighbours = symmetrize_edges(edges)
    min_neighbours = neighbours.groupBy(col("node").alias("b")).agg(
        F.min(least("node", "other")).alias("lowest")
    )
    return (
        join_lookup(edges, min_neighbours, "b")
        .select("a", col("lowest").alias("b"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("a").agg(F.min("b").alias("lowest"))
    larger_node = when(col("b") == col("lowest"), col("a")).otherwise(col("b"))
    return (
        join_lookup(edges, min_neighbours, "a")
        .select(larger_node.alias("a"), col("lowest").alias("b"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    nodes = (
        symmetrize_edges(edges)
        .groupBy("node")
        .agg(count("*").alias("degree"), F.min("other").alias("lowest"))
    )
    return nodes.filter((col("lowest") < col("node")) & (col("degree") > 1)).isEmpty()
