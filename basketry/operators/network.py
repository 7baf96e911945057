"""The co-purchase graph: nodes are products, and edges are weighted by the number of shared baskets."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from basketry.operators import graph
from basketry.operators.baskets import (
    PAIR_THRESHOLD,
    basket_members,
    count_pairs_with_item_counts,
)
from basketry.operators.cooccurrence import count_pairs
from basketry.operators.skew import join_lookup
from basketry.sources.scratch import materialize


def build_product_edges(
    lines: DataFrame, count_threshold: int = PAIR_THRESHOLD
) -> DataFrame:
    """Materialize the edges ``a, b, weight`` between products that share more than ``count_threshold`` baskets."""
    return materialize(
        count_pairs(basket_members(lines), count_threshold).withColumnRenamed(
            "shared", "weight"
        )
    )


def product_families(
    lines: DataFrame,
    count_threshold: int = PAIR_THRESHOLD,
    min_jaccard: Fraction = Fraction(1, 20),
) -> DataFrame:
    """Find bundle candidates as connected components over strong edges. ``family_id`` is the lowest product ID.

    An edge is strong if the Jaccard similarity of the two products' baskets is at least ``min_jaccard``, which prevents
    a best seller from merging everything into one component.
    """
    union_count = col("groups_a") + col("groups_b") - col("shared")
    is_strong = (
        col("shared") * min_jaccard.denominator >= union_count * min_jaccard.numerator
    )
    edges = materialize(
        count_pairs_with_item_counts(basket_members(lines), count_threshold)
        .filter(is_strong)
        .select("a", "b")
    )

    components = graph.connected_components(edges)
    component_sizes = components.groupBy("component").agg(
        count("*").alias("family_size")
    )
    degrees = (
        graph.symmetrize_edges(edges)
        .groupBy("node")
        .agg(count("*").alias("link_count"))
    )
    return join_lookup(
        components.join(degrees, "node"), component_sizes, "component"
    ).select(
        col("node").alias("product_id"),
        col("component").alias("family_id"),
        "family_size",
        "link_count",
    )


def product_centrality(
    lines: DataFrame, count_threshold: int = PAIR_THRESHOLD, iterations: int = 20
) -> DataFrame:
    """Compute PageRank for each product in the graph. A high score indicates a product bought with many others."""
    scores = graph.page_rank(build_product_edges(lines, count_threshold), iterations)
    return scores.toDF("product_id", "companion_count", "total_weight", "score")
