"""Market basket analysis. A basket is the set of distinct products in one order; no order header is required.

``pairs`` is the output of :func:`fact_market_basket`, either recomputed or read from the gold layer.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    inline,
    lit,
    struct,
)

from basketry.functions.labels import matches_name
from basketry.functions.measures import cumulative_share, share
from basketry.operators.cooccurrence import (
    MAX_GROUP_WIDTH,
    count_bipartite_pairs,
    count_pairs,
    compute_membership_stats,
)
from basketry.operators.ordering import top_k_rows
from basketry.operators.sequences import (
    build_basket_sequence,
    compute_basket_transitions,
    purchases,
)
from basketry.operators.skew import join_lookup, split_large_groups, repartition_by_key
from basketry.sources.scratch import materialize

# Two products count as bought together if they co-occur in more than this many baskets.
PAIR_THRESHOLD = 10
PAIR_KEY = ["product_id_a", "product_id_b"]


def basket_members(lines: DataFrame) -> DataFrame:
    """Convert order lines to the ``group, item`` schema expected by the co-occurrence operators."""
    return purchases(lines).toDF("group", "item")


def fact_market_basket(lines: DataFrame, more_than: int = PAIR_THRESHOLD) -> DataFrame:
    """Count product pairs that co-occur in more than ``more_than`` baskets, with one row per direction."""
    return to_pair_table(count_pairs(basket_members(lines), more_than))


def to_pair_table(pair_counts: DataFrame) -> DataFrame:
    """Expand each ``a, b, shared`` row with a < b into the two directed rows of the market basket fact."""
    directions = array(
        struct("a", "b"), struct(col("b").alias("a"), col("a").alias("b"))
    )
    return pair_counts.select(inline(directions), "shared").toDF(
        *PAIR_KEY, "items_bought_together"
    )


def find_product_id(products: DataFrame, name: str) -> int | None:
    """Look up a product id by name, ignoring case and trailing spaces. Return None if not found; raise if ambiguous."""
    matches = (
        products.filter(matches_name(col("product_name"), name))
        .select("product_id")
        .take(2)
    )
    if len(matches) > 1:
        raise ValueError(f"several products are named {name!r}")
    return matches[0].product_id if matches else None


def count_pairs_for_product(
    lines: DataFrame, product_id: int | None, more_than: int = PAIR_THRESHOLD
) -> DataFrame:
    """Compute one product's market basket fact rows in linear time, for when the stored fact is unavailable."""
    purchased = purchases(lines)
    target_id = lit(product_id).cast("bigint")
    target_orders = (
        purchased.filter(col("product_id") == target_id).select("order_id").distinct()
    )
    co_purchases = join_lookup(
        purchased.filter(col("product_id") != target_id), target_orders, "order_id"
    )
    return (
        repartition_by_key(co_purchases, "order_id", "product_id")
        .distinct()
        .groupBy(col("product_id").alias("product_id_b"))
        .agg(count("*").alias("items_bought_together"))
        .filter(col("items_bought_together") > more_than)
        .select(target_id.alias("product_id_a"), "*")
    )


def related_items(
    pairs: DataFrame, products: DataFrame, product_id: int | None, k: int = 10
) -> DataFrame:
    """Return the ``k`` catalogue products most often bought with a product. Reads one key range of the stored fact."""
    candidates = pairs.filter(col("product_id_a") == lit(product_id)).withColumnRenamed(
        "product_id_b", "product_id"
    )
    top_k = top_k_rows(
        candidates.join(products, "product_id"),
        [desc("items_bought_together"), "product_id"],
        k,
    )
    return top_k.select(
        "rank_no", "product_id", "product_name", "items_bought_together"
    )


def top_related_products(
    pairs: DataFrame, products: DataFrame, k: int = 10
) -> DataFrame:
    """For each product in ``pairs``, return the ``k`` catalogue products most often bought with it."""
    catalogue_ids = products.select(col("product_id").alias("companion_id"))
    candidates = pairs.toDF("product_id", "companion_id", "items_bought_together").join(
        catalogue_ids, "companion_id"
    )
    return top_k_rows(
        candidates,
        [desc("items_bought_together"), "companion_id"],
        k,
        per=["product_id"],
    )


def build_related_items_lookup(
    pairs: DataFrame, products: DataFrame, k: int = 10
) -> DataFrame:
    """Build the 'bought together' lookup table: each catalogue product's top related products and their names."""
    names = products.select(
        col("product_id").alias("companion_id"),
        col("product_name").alias("companion_name"),
    )
    related = (
        top_related_products(pairs, products, k)
        .join(products, "product_id", "left_semi")
        .join(names, "companion_id")
    )
    return related.select(
        "product_id",
        "rank_no",
        "companion_id",
        "companion_name",
        "items_bought_together",
    )


def basket_sizes(lines: DataFrame) -> DataFrame:
    """Count the distinct products in each basket, as ``order_id, basket_size``."""
    basket_items = repartition_by_key(
        purchases(lines), "order_id", "product_id"
    ).distinct()
    return (
        repartition_by_key(basket_items, "order_id")
        .groupBy("order_id")
        .agg(count("*").alias("basket_size"))
    )


def basket_size_distribution(lines: DataFrame) -> DataFrame:
    """Return the count and share of baskets by size. The result is small: n lines yield fewer than sqrt(2n) sizes."""
    histogram = (
        basket_sizes(lines)
        .groupBy(col("basket_size").cast("int"))
        .agg(count("*").alias("basket_count"))
    )
    return histogram.withColumns(
        {
            "basket_share": share("basket_count"),
            "cumulative_share": cumulative_share("basket_count", "basket_size"),
        }
    )


def association_rules(lines: DataFrame, more_than: int = PAIR_THRESHOLD) -> DataFrame:
    """Return the association rules a -> b for all frequent pairs, with support, confidence and lift."""
    pairs = count_pairs_with_item_counts(
        basket_members(lines), more_than, both_ways=True
    )
    return pairs.select(
        col("a").alias("product_id_a"),
        col("b").alias("product_id_b"),
        col("shared").alias("items_bought_together"),
        (col("shared") / col("groups")).alias("support"),
        _confidence().alias("confidence"),
        _lift().alias("lift"),
    )


def aisle_affinity(
    lines: DataFrame, products: DataFrame, more_than: int = PAIR_THRESHOLD
) -> DataFrame:
    """Return aisle pairs that co-occur in orders. A lift above 1 suggests placing them close together."""
    order_aisles = (
        purchases(lines)
        .join(products, "product_id")
        .select("order_id", "aisle_id")
        .dropna()
    )
    return (
        count_pairs_with_item_counts(order_aisles.toDF("group", "item"), more_than)
        .select("a", "b", "shared", "groups_a", "groups_b", _lift())
        .toDF(
            "aisle_id_a",
            "aisle_id_b",
            "order_count",
            "order_count_a",
            "order_count_b",
            "lift",
        )
    )


def next_order_rules(
    orders: DataFrame, lines: DataFrame, more_than: int = PAIR_THRESHOLD
) -> DataFrame:
    """Return sequential rules (a in one order -> b in the next) with confidence and lift. a may equal b."""
    sequence = build_basket_sequence(orders, lines, with_products=True)
    transitions = compute_basket_transitions(sequence, lines, as_lists=True)
    bipartite_members = materialize(
        transitions.select("order_id", "before", "after").toDF("group", "a", "b")
    )

    def count_transitions_by_item(side: str) -> DataFrame:
        items = bipartite_members.select(explode(side).alias(side))
        return materialize(items.groupBy(side).agg(count("*").alias(f"groups_{side}")))

    return (
        count_bipartite_pairs(bipartite_members, more_than)
        .join(count_transitions_by_item("a"), "a")
        .join(count_transitions_by_item("b"), "b")
        .withColumn("groups", sequence.agg(count("previous_order_id")).scalar())
        .select("a", "b", "shared", _confidence(), _lift())
        .toDF("product_id", "next_product_id", "step_count", "confidence", "lift")
    )


def cart_cross_sell(
    lines: DataFrame,
    related_products: DataFrame,
    k: int = 3,
    width: int = MAX_GROUP_WIDTH,
) -> DataFrame:
    """Recommend the top ``k`` products not in each basket, scored from the :func:`top_related_products` of its items.

    Baskets of up to ``width`` lines are shuffled once and scored within their partition. Larger ones are distributed
    across the cluster.
    """
    entry = struct(
        col("companion_id").alias("product_id"),
        col("items_bought_together").alias("score"),
    )
    related_lookup = materialize(
        related_products.groupBy("product_id").agg(collect_list(entry).alias("entries"))
    )

    def recommend(basket_items: DataFrame) -> DataFrame:
        # Append each product to its own list with a null score, so products already in the basket can be filtered out.
        self_entry = struct("product_id", lit(None).cast("bigint").alias("score"))
        entries = array_append(coalesce("entries", array()), self_entry)
        scores = (
            basket_items.distinct()
            .join(related_lookup, "product_id", "left")
            .select("order_id", inline(entries))
            .groupBy("order_id", "product_id")
            .agg(
                F.sum("score").alias("score"),
                bool_or(col("score").isNull()).alias("held"),
            )
        )
        top_k = top_k_rows(
            scores.filter(~col("held")),
            [desc("score"), "product_id"],
            k,
            per=["order_id"],
        )
        return top_k.select("order_id", "rank_no", "product_id", "score")

    small_baskets, large_baskets = split_large_groups(
        purchases(lines), ["order_id"], width
    )
    recommendations = recommend(repartition_by_key(small_baskets, "order_id"))
    return (
        recommendations
        if large_baskets is None
        else recommendations.unionByName(recommend(large_baskets))
    )


def count_pairs_with_item_counts(
    members: DataFrame, more_than: int, both_ways: bool = False
) -> DataFrame:
    """Return ``count_pairs`` plus the group counts for ``a``, for ``b`` and overall, scanning the input once."""
    members = materialize(members.distinct())
    stats = compute_membership_stats(members)
    pairs = count_pairs(members, more_than, census=stats)
    return (
        (to_pair_table(pairs).toDF(*pairs.columns) if both_ways else pairs)
        .join(stats.items.toDF("a", "groups_a"), "a")
        .join(stats.items.toDF("b", "groups_b"), "b")
        .withColumn("groups", stats.groups)
    )


def _confidence() -> Column:
    return col("shared") / col("groups_a")


def _lift() -> Column:
    # Cast to double because multiplying basket counts can overflow a 64-bit integer.
    return (
        col("shared").cast("double")
        * col("groups")
        / (col("groups_a").cast("double") * col("groups_b"))
    )
