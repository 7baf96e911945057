"""Level-wise frequent itemset mining (Agrawal and Srikant, 1994) on projected baskets.

FP-growth would hold each product's conditional tree in one task's memory. Here every level is a grouped count that
can spill to disk, and after each level baskets are pruned to the products that can still extend a frequent itemset.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial, reduce
from itertools import islice
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    array_remove,
    col,
    collect_list,
    collect_set,
    concat,
    count_distinct,
    explode,
    get,
    lit,
    sort_array,
    try_divide,
    when,
)

from basketry.operators.baskets import PAIR_THRESHOLD, basket_members
from basketry.operators.cooccurrence import (
    MAX_GROUP_WIDTH,
    count_pairs,
    explode_array_pairs,
)
from basketry.operators.skew import split_large_groups, repartition_by_key
from basketry.sources.scratch import materialize


def find_frequent_itemsets(
    lines: DataFrame,
    min_support: Fraction = Fraction(1, 1000),
    count_threshold: int = PAIR_THRESHOLD,
    max_size: int | None = None,
) -> DataFrame:
    """Return ``items, basket_count, support`` for every frequent itemset, with ``items`` sorted.

    An itemset is frequent if it occurs in more than ``count_threshold`` baskets and meets ``min_support``.
    Only frequent products are collected into arrays, and there are at most (mean basket size / ``min_support``) of
    those, regardless of the data volume or the size of any one basket.
    """
    members = basket_members(lines)
    total_baskets = members.select("group").distinct().count()
    min_count = max(count_threshold + 1, ceil(total_baskets * min_support))

    item_counts = members.groupBy("item").agg(count_distinct("group").alias("shared"))
    frequent_items = materialize(item_counts.filter(col("shared") >= min_count))
    itemsets_by_level = [frequent_items.select(array("item").alias("items"), "shared")]
    levels = _iter_itemset_levels(
        members.join(frequent_items, "item", "left_semi"), frequent_items, min_count
    )
    for level in islice(levels, None if max_size is None else max_size - 1):
        itemsets_by_level.append(
            level.select(sort_array(concat("prefix", array("a", "b"))), "shared")
        )

    itemsets = reduce(DataFrame.union, itemsets_by_level).withColumnRenamed(
        "shared", "basket_count"
    )
    return itemsets.withColumn(
        "support", try_divide("basket_count", lit(total_baskets))
    )


def mine_association_rules(
    lines: DataFrame,
    min_support: Fraction = Fraction(1, 10_000),
    count_threshold: int = PAIR_THRESHOLD,
) -> DataFrame:
    """Generate the three rules ``{a, b} -> c`` for each frequent 3-itemset, with confidence and lift."""
    itemsets = find_frequent_itemsets(lines, min_support, count_threshold, max_size=3)
    singletons, pairs, triples = (
        itemsets.filter(F.size("items") == size) for size in (1, 2, 3)
    )
    rules = triples.select(
        "items", "basket_count", explode("items").alias("then_product_id")
    )
    confidence = col("basket_count") / col("pair_count")
    return (
        rules.withColumn("items", array_remove("items", col("then_product_id")))
        .join(pairs.select("items", col("basket_count").alias("pair_count")), "items")
        .join(
            singletons.select(get("items", 0).alias("then_product_id"), "support"),
            "then_product_id",
        )
        .select(
            get("items", 0).alias("product_id_a"),
            get("items", 1).alias("product_id_b"),
            "then_product_id",
            "basket_count",
            confidence.alias("confidence"),
            (confidence / col("support")).alias("lift"),
        )
    )


def _iter_itemset_levels(
    members: DataFrame, frequent_items: DataFrame, min_count: int
) -> Iterator[DataFrame]:
    """Yield the frequent itemsets of size 2, 3 and so on as ``prefix, a, b, shared``, until a level is empty.

    In a projected row, ``baskets`` counts the baskets that contain ``prefix`` and the candidate extensions in ``rest``.
    """
    level = materialize(
        count_pairs(members, min_count - 1).withColumn(
            "prefix", array().cast("array<bigint>")
        )
    )
    project = partial(_project_baskets, members)
    while not level.isEmpty():
        yield level
        extensible = project(_find_prefix_extensions(level, frequent_items)).filter(
            F.size("rest") > 1
        )
        grouped_projections = extensible.groupBy(
            "prefix", sort_array("rest").alias("rest")
        )
        projected = materialize(
            grouped_projections.agg(F.sum("baskets").alias("baskets"))
        )
        candidates = explode_array_pairs(
            repartition_by_key(projected, "prefix", "rest"), "rest", "prefix", "baskets"
        )
        candidate_counts = candidates.groupBy("prefix", "a", "b").agg(
            F.sum("baskets").alias("shared")
        )
        level = materialize(candidate_counts.filter(col("shared") >= min_count))
        project = partial(_extend_projection, projected)


def _find_prefix_extensions(level: DataFrame, frequent_items: DataFrame) -> DataFrame:
    """Return, for each prefix, the products that extend it to an itemset in ``level``.

    A prefix is a frequent itemset without its most frequent product. Growing itemsets from their rarest product keeps
    the extension lists short: a best seller is added last and has no extensions of its own.
    """
    a = col("a")
    b = col("b")
    a_is_rarer = col("count_a") <= col("count_b")
    prefix_extensions = (
        level.join(frequent_items.toDF("a", "count_a"), "a")
        .join(frequent_items.toDF("b", "count_b"), "b")
        .groupBy(
            array_append("prefix", when(a_is_rarer, a).otherwise(b)).alias("prefix")
        )
        .agg(collect_list(when(a_is_rarer, b).otherwise(a)).alias("extensions"))
    )
    return materialize(prefix_extensions.filter(F.size("extensions") > 1))


def _project_baskets(members: DataFrame, extensions: DataFrame) -> DataFrame:
    """Build the initial projection. Large baskets are semi-joined with the extensions instead of collected whole."""
    small_groups, large_groups = split_large_groups(members, ["group"], MAX_GROUP_WIDTH)
    baskets = (
        repartition_by_key(small_groups, "group")
        .groupBy("group")
        .agg(collect_set("item").alias("rest"))
    )
    projected = _extend_projection(
        baskets.select(array().alias("prefix"), "rest", lit(1).alias("baskets")),
        extensions,
    )
    if large_groups is None:
        return projected
    large_groups = materialize(large_groups.distinct())
    large_projected = (
        large_groups.select("group", array("item").alias("prefix"))
        .join(extensions, "prefix")
        .withColumn("item", explode("extensions"))
        .join(large_groups, ["group", "item"], "left_semi")
        .groupBy("group", "prefix")
        .agg(collect_list("item").alias("rest"))
    )
    return projected.union(large_projected.select("prefix", "rest", lit(1)))


def _extend_projection(projected: DataFrame, extensions: DataFrame) -> DataFrame:
    """Extend ``prefix`` by each product in ``rest``, then prune ``rest`` to the extensions of the new prefix."""
    return (
        projected.withColumn("item", explode("rest"))
        .withColumn("prefix", array_append("prefix", col("item")))
        .join(extensions, "prefix")
        .select(
            "prefix", array_intersect("extensions", "rest").alias("rest"), "baskets"
        )
    )
