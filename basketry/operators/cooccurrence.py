"""Exact co-occurrence counts for item pairs, without generating every pair in a large group.

A narrow group has at most ``width`` rows, so its pairs are generated within one task at a bounded cost. Wide groups
are counted by item instead. A pair that never occurs in a narrow group can exceed a threshold t only if both of its
items are in more than t wide groups, so only these *recurring* items are paired, using a tiled join distributed across
the cluster. Every other candidate pair is already known from the narrow groups and is looked up in the at most t wide
groups of its less frequent item. An order containing the whole catalogue therefore costs one lookup per known pair.

Two input schemas are used. *Members* are ``group, item``, both non-null. *Bipartite members* are ``group, a, b``: a row
adds ``a`` to the group's left side, ``b`` to its right side, or both, and a pair takes one item from each side.
Duplicate rows do not affect pair counts.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    explode_outer,
    flatten,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from basketry.functions.measures import share
from basketry.operators.skew import (
    join_many_to_many,
    get_shuffle_partitions,
    split_by_keys,
    split_large_groups,
    repartition_by_key,
)
from basketry.sources.scratch import materialize

MAX_GROUP_WIDTH = 512


class MembershipStats(NamedTuple):
    """Row counts per item (``item, rows``), the keys of wide groups (``group``), and the total number of groups."""

    items: DataFrame
    wide: DataFrame
    groups: Column


def compute_membership_stats(
    members: DataFrame, width: int = MAX_GROUP_WIDTH
) -> MembershipStats:
    """Count rows by item and by group in one scan. Without duplicates, an item's row count is its group count."""
    counts = members.groupingSets([["item"], ["group"]], "item", "group").count()
    wide_group = when(col("count") > width, col("group")).alias("group")
    aggs = F.sum("count").alias("rows"), count("group").alias("groups")
    stats = materialize(counts.groupBy("item", wide_group).agg(*aggs))
    group_count = stats.agg(F.sum("groups")).scalar()
    return MembershipStats(
        stats.select("item", "rows").dropna(),
        stats.select("group").dropna(),
        group_count,
    )


def count_pairs(
    members: DataFrame,
    more_than: int,
    width: int = MAX_GROUP_WIDTH,
    census: MembershipStats | None = None,
) -> DataFrame:
    """Return ``a, b, shared`` for item pairs a < b that co-occur in more than ``more_than`` groups."""
    census = census or compute_membership_stats(members, width)
    # Prune infrequent items: no pair that contains one can exceed the threshold.
    frequent_items = census.items.filter(col("rows") > more_than)
    narrow, wide = split_by_keys(
        members.join(frequent_items, "item", "left_semi"), census.wide
    )
    counts = _aggregate_pair_counts(_list_narrow_group_pairs(narrow))
    if wide is None:
        return counts.filter(col("shared") > more_than)
    return _add_wide_group_counts(
        counts, *_to_join_sides(wide), col("a") < col("b"), more_than, width
    )


def count_candidate_pairs(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Return ``a, b, shared`` for the given pairs that occur in any group. Both inputs must be deduplicated."""
    left, right = (members.select("group", col("item").alias(side)) for side in "ab")
    return _aggregate_pair_counts(
        pairs.join(left, "a").join(right, ["group", "b"], "left_semi")
    )


def list_recurring_pairs(
    members: DataFrame, items: DataFrame, more_than: int
) -> DataFrame:
    """Return pairs ``a, b`` (a < b) of recurring items, once per shared group, where at least one is in ``items``."""
    recurring_items = members.groupBy("item").count().filter(col("count") > more_than)
    left, right = _to_join_sides(members.join(recurring_items, "item", "left_semi"))
    pairs = join_many_to_many(
        left.join(items.toDF("a"), "a", "left_semi"), right, ["group"]
    ).filter(col("a") != col("b"))
    return pairs.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))


def count_bipartite_pairs(
    bipartite_members: DataFrame, more_than: int, width: int = MAX_GROUP_WIDTH
) -> DataFrame:
    """Return ``a, b, shared`` for left and right items that co-occur in more than ``more_than`` groups.

    Either side may be an array of items, which is much cheaper to shuffle. The caller must bound the array sizes in
    narrow groups. Single-row groups skip the aggregation by group.
    """
    scalar_sides = [
        side
        for side in "ab"
        if not isinstance(bipartite_members.schema[side].dataType, ArrayType)
    ]
    item_arrays = bipartite_members.withColumns(
        {side: when(isnotnull(side), array(side)) for side in scalar_sides}
    )
    single_row_groups, multi_row_groups = split_large_groups(item_arrays, ["group"], 1)
    groups, wide = (
        single_row_groups.select(
            "group", *(array_distinct(side).alias(side) for side in "ab")
        ),
        None,
    )
    if multi_row_groups is not None:
        narrow, wide = split_large_groups(
            materialize(multi_row_groups), ["group"], width
        )
        item_aggs = (
            array_distinct(flatten(collect_list(side))).alias(side) for side in "ab"
        )
        groups = groups.union(
            materialize(
                repartition_by_key(narrow, "group").groupBy("group").agg(*item_aggs)
            )
        )
    counts = _count_narrow_bipartite_pairs(groups)
    if wide is None:
        return counts.filter(col("shared") > more_than)
    left, right = (
        materialize(wide.select("group", explode(side).alias(side)).distinct())
        for side in "ab"
    )
    return _add_wide_group_counts(counts, left, right, lit(True), more_than, width)


def list_pairs(members: DataFrame, width: int = MAX_GROUP_WIDTH) -> DataFrame:
    """Return every pair occurrence as ``group, a, b`` with a < b. Callers should prune ``members`` first."""
    narrow, wide = split_large_groups(members, ["group"], width)
    pairs = _list_narrow_group_pairs(narrow)
    if wide is None:
        return pairs
    return pairs.unionByName(
        join_many_to_many(*_to_join_sides(wide), ["group"], width).filter(
            col("a") < col("b")
        )
    )


def explode_array_pairs(df: DataFrame, array_col: str, *keep_cols: str) -> DataFrame:
    """Pair each element ``a`` with each later ``b``, retaining ``keep_cols``. The caller must bound the array size."""
    exploded = df.select(*keep_cols, array_col, posexplode(array_col).alias("_at", "a"))
    later_items = F.slice(array_col, col("_at") + 2, size(array_col))
    return exploded.select(*keep_cols, "a", explode(later_items).alias("b"))


def _aggregate_pair_counts(pairs: DataFrame, *partition_cols: str) -> DataFrame:
    return (
        pairs.groupBy(*partition_cols, "a", "b")
        .agg(count("*").alias("shared"))
        .drop(*partition_cols)
    )


def _to_join_sides(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    deduplicated = materialize(members.select("group", "item").distinct())
    return deduplicated.toDF("group", "a"), deduplicated.toDF("group", "b")


def _list_narrow_group_pairs(members: DataFrame) -> DataFrame:
    groups = (
        repartition_by_key(members, "group")
        .groupBy("group")
        .agg(sort_array(collect_set("item")).alias("items"))
    )
    return explode_array_pairs(groups, "items", "group")


def _count_narrow_bipartite_pairs(groups: DataFrame) -> DataFrame:
    """Compute ``a, b, shared`` from one row per ``group``, with its distinct items in the arrays ``a`` and ``b``.

    Most pairs are rare, so map-side aggregation would barely reduce the shuffle. Instead, each left item is hashed to
    one partition, which receives the matching right arrays and computes the final counts locally. If a hot item would
    give a partition more than twice the mean number of pairs, that partition's rows are repartitioned by group.
    """
    # Each task holds both the partial and the final counts in memory, so use partitions of half the usual size.
    num_partitions = 2 * get_shuffle_partitions(groups)

    def get_partition_id(item: Column) -> Column:
        return pmod(F.hash(item), lit(num_partitions))

    def filter_partition_items(replicated: DataFrame) -> DataFrame:
        return replicated.withColumn(
            "a", F.filter("a", lambda _, idx: get("_owners", idx) == col("_task"))
        )

    def explode_pairs(item_arrays: DataFrame) -> DataFrame:
        # Left arrays are never empty. With a plain explode, Spark would evaluate them twice more just to check that.
        return item_arrays.withColumn("a", explode_outer("a")).withColumn(
            "b", explode("b")
        )

    non_null_groups = groups.dropna()
    left_items = non_null_groups.select("a", size("b").alias("pairs")).withColumn(
        "a", explode("a")
    )
    partition_sizes = left_items.groupBy(get_partition_id(col("a")).alias("_task")).agg(
        F.sum("pairs").alias("pairs")
    )
    skewed_partitions = (
        partition_sizes.withColumn("share", share("pairs"))
        .filter(col("share") > 2 / num_partitions)
        .select("_task")
    )
    with_partition_ids = non_null_groups.withColumn(
        "_owners", transform("a", get_partition_id)
    )
    balanced, skewed = split_by_keys(
        with_partition_ids.withColumn("_task", explode(array_distinct("_owners"))),
        skewed_partitions,
    )
    counts = _aggregate_pair_counts(
        explode_pairs(
            filter_partition_items(balanced).repartitionById(num_partitions, "_task")
        ),
        "_task",
    )
    return (
        counts
        if skewed is None
        else counts.union(
            _aggregate_pair_counts(
                explode_pairs(
                    repartition_by_key(filter_partition_items(skewed), "group")
                )
            )
        )
    )


def _add_wide_group_counts(
    narrow_counts: DataFrame,
    left: DataFrame,
    right: DataFrame,
    pair_filter: Column,
    more_than: int,
    width: int,
) -> DataFrame:
    """Add the pair counts from wide groups. ``reach_a`` and ``reach_b`` count the wide groups containing each item."""
    left_counts = materialize(left.groupBy("a").agg(count("*").alias("reach_a")))
    right_counts = materialize(right.groupBy("b").agg(count("*").alias("reach_b")))
    a_is_recurring = col("reach_a") > more_than
    b_is_recurring = col("reach_b") > more_than

    candidates = materialize(
        narrow_counts.join(left_counts, "a", "left")
        .join(right_counts, "b", "left")
        .fillna(0, ["reach_a", "reach_b"])
        .filter(col("shared") + least("reach_a", "reach_b") > more_than)
    )
    occurrences = [
        candidates.filter(~a_is_recurring)
        .join(left, "a")
        .join(right, ["group", "b"], "left_semi")
    ]
    if not left_counts.filter(a_is_recurring).isEmpty():
        recurring_left = left.join(left_counts.filter(a_is_recurring), "a", "left_semi")
        recurring_right = right.join(
            right_counts.filter(b_is_recurring), "b", "left_semi"
        )
        occurrences += [
            candidates.filter(a_is_recurring & ~b_is_recurring)
            .join(right, "b")
            .join(left, ["group", "a"], "left_semi"),
            join_many_to_many(recurring_left, recurring_right, ["group"], width).filter(
                pair_filter
            ),
        ]
    increments = (df.select("a", "b", lit(1)) for df in occurrences)
    partial_counts = reduce(
        DataFrame.union, increments, candidates.select("a", "b", "shared")
    )
    return (
        partial_counts.groupBy("a", "b")
        .agg(F.sum("shared").alias("shared"))
        .filter(col("shared") > more_than)
    )
