"""Tests that skew-aware operators match their standard counterparts and spread hot keys across tasks."""

import itertools
import random
import shutil
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, lit, pmod, spark_partition_id, when

from basketry import schemas
from basketry.operators import cooccurrence, skew
from basketry.operators.ordering import with_window_columns, top_k_rows
from basketry.queries import all_queries
from basketry.session import FORCE_SKEW_JOIN_SETTING, create_local_df
from tests.comparison import assert_same_rows, group_values_by_key, get_physical_plan

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SMALL_PARTITIONS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
}


def make_skewed_df(spark, num_rows: int):
    """Return a ``key, id`` DataFrame in which key 0 holds a third of the rows."""
    return spark.range(num_rows).select(
        when(col("id") % 3 == 0, 0).otherwise(col("id") % 500).alias("key"), "id"
    )


def largest_task_share(df) -> float:
    counts = [count for _, count in df.groupBy(spark_partition_id()).count().collect()]
    return max(counts) / sum(counts)


def generate_random_groups(seed: int) -> list[tuple[int, int]]:
    """Generate ``(group, item)`` rows with many small groups, a few large ones, long-tailed items and duplicates."""
    rng = random.Random(seed)
    sizes = [rng.randrange(1, 7) for _ in range(60)] + [25] * 7 + [200]
    weights = [1 / rank for rank in range(1, 41)]
    groups = (rng.choices(range(-5, 35), weights, k=size) for size in sizes)
    return [(group, item) for group, items in enumerate(groups) for item in items]


def brute_force_pairs(members) -> list[tuple[int, int, int]]:
    groups = group_values_by_key(members).items()
    return [
        (group, *pair)
        for group, items in groups
        for pair in itertools.combinations(sorted(items), 2)
    ]


def test_aqe_splits_hot_key_only_with_join_lookup(spark, configure):
    configure(NO_BROADCAST | SMALL_PARTITIONS)
    df = make_skewed_df(spark, 60_000)
    lookup_df = make_skewed_df(spark, 3000).groupBy("key").count()
    plain_join_df = df.join(lookup_df, "key")
    skew_join_df = skew.join_lookup(df, lookup_df, "key")

    assert_same_rows(skew_join_df.collect(), plain_join_df.collect())
    assert "skew=true" in get_physical_plan(skew_join_df)
    assert "skew=true" not in get_physical_plan(plain_join_df)


@pytest.fixture(scope="module")
def hot_dir(spark, awkward_dir, tmp_path_factory) -> str:
    """Write a skewed dataset: one customer has a third of the orders, and one order has a third of the lines."""
    data_dir = tmp_path_factory.mktemp("hot")
    for table in ("products", "aisles", "departments"):
        shutil.copy(f"{awkward_dir}/{table}.parquet", data_dir)
    df = make_skewed_df(spark, 90_000).withColumn(
        schemas.LOADED_AT, lit("2026-01-01").cast("timestamp_ntz")
    )
    one = lit(1)
    product_id = pmod(F.hash("id"), lit(600))
    header_cols = {
        "order_id": col("id"),
        "user_id": col("key"),
        "order_number": product_id,
        "order_dow": one,
    }
    header_cols |= {"order_hour_of_day": one, "days_since_prior_order": one}
    df.withColumns(header_cols).to(schemas.ORDER_HEADERS).write.parquet(
        str(data_dir / "order_headers.parquet")
    )
    lines_df = df.withColumns({"order_id": col("key"), "product_id": product_id})
    lines_df.to(schemas.ORDER_LINES).write.parquet(
        str(data_dir / "order_products.parquet")
    )
    return str(data_dir)


@pytest.mark.parametrize(
    "name", ["related_items", "item_deep_dive", "category_hourly_performance"]
)
def test_queries_split_hot_keys_without_library_session_config(
    spark, hot_dir, configure, name
):
    configure(NO_BROADCAST | SMALL_PARTITIONS | {FORCE_SKEW_JOIN_SETTING: "false"})
    spark.conf.unset(FORCE_SKEW_JOIN_SETTING)
    result_df = all_queries()[name](spark, hot_dir)

    assert result_df.collect() and "skew=true" in get_physical_plan(result_df)


def test_join_salted_by_column_distributes_hot_key_without_aqe(spark, configure):
    configure(NO_BROADCAST | {"spark.sql.adaptive.enabled": "false"})
    df = make_skewed_df(spark, 9000).union(
        create_local_df(spark, [(None, -1), (1, None)], "key bigint, id bigint")
    )
    lookup_df = spark.range(400).select(
        col("id").alias("key"), (col("id") * 2).alias("value")
    )
    joined_df = skew.join_salted_by_column(df, lookup_df, "key", "id", "left")

    assert_same_rows(joined_df.collect(), df.join(lookup_df, "key", "left").collect())
    assert largest_task_share(joined_df) < 0.25


@pytest.mark.parametrize(
    "max_broadcast, join", [(1000, "BroadcastHashJoin"), (10, "SortMergeJoin")]
)
def test_join_salted_broadcasts_lookup_only_within_size_limit(
    spark, configure, max_broadcast, join
):
    configure({"spark.sql.adaptive.enabled": "false"})
    df = make_skewed_df(spark, 9000).union(
        create_local_df(spark, [(None, -1)], "key bigint, id bigint")
    )
    lookup_df = spark.range(400).select(
        col("id").alias("key"), (col("id") * 2).alias("value")
    )
    joined_df = skew.join_salted(df, lookup_df, "key", "left", max_broadcast)

    assert_same_rows(joined_df.collect(), df.join(lookup_df, "key", "left").collect())
    assert join in get_physical_plan(joined_df)
    assert largest_task_share(joined_df) < 0.25


def test_join_many_to_many_distributes_key_skewed_on_both_sides(spark):
    left_df = make_skewed_df(spark, 600).union(make_skewed_df(spark, 30))
    right_df = make_skewed_df(spark, 300).withColumnRenamed("id", "other")
    joined_df = skew.join_many_to_many(left_df, right_df, ["key"], width=10)

    assert_same_rows(joined_df.collect(), left_df.join(right_df, "key").collect())
    assert largest_task_share(joined_df) < 0.25


@pytest.mark.parametrize("max_keys", [1000, 1])
def test_split_large_groups_preserves_rows_regardless_of_broadcast_limit(
    spark, monkeypatch, max_keys
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", max_keys)
    members = generate_random_groups(0)
    sizes = Counter(group for group, _ in members)
    df = create_local_df(spark, members, "group bigint, item bigint")
    small_df, large_df = skew.split_large_groups(df, ["group"], 6)

    assert_same_rows(small_df.collect(), [row for row in members if sizes[row[0]] <= 6])
    assert_same_rows(large_df.collect(), [row for row in members if sizes[row[0]] > 6])
    assert skew.split_large_groups(df, ["group"], 200)[1] is None


@pytest.mark.parametrize("max_window_rows", [10_000, 20])
def test_with_window_columns_matches_python_reference(spark, max_window_rows):
    rng = random.Random(3)
    keys = [rng.choice([0, 0, 1, rng.randrange(50)]) for _ in range(400)]
    rows = [(key, i % 3, i, rng.choice([None, -2, 5])) for i, key in enumerate(keys)]
    expected = []
    for _, group in itertools.groupby(sorted(rows), key=lambda row: row[0]):
        group = list(group)
        values = [row[3] for row in group]
        running_sums = list(itertools.accumulate(value or 0 for value in values))
        padded = [None, *values, None]
        for i, row in enumerate(group):
            expected.append(
                (
                    *row,
                    i + 1,
                    len(group),
                    running_sums[i],
                    running_sums[-1],
                    padded[i],
                    padded[i + 2],
                )
            )

    df = create_local_df(spark, rows, "key int, major int, minor int, value int")
    windowed_df = with_window_columns(
        df, ["key"], ["major", "minor"], ["value"], ["value"], max_window_rows
    )
    assert_same_rows(windowed_df.collect(), expected)


def test_with_window_columns_distributes_single_group_across_partitions(
    spark, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    windowed_df = with_window_columns(
        spark.range(20_000), [], ["id"], max_window_rows=100
    )
    correctly_numbered_df = windowed_df.filter(col("position") == col("id") + 1)

    assert correctly_numbered_df.count() == 20_000
    assert largest_task_share(correctly_numbered_df) < 0.5


def test_top_k_rows_applies_partial_limit_before_shuffle(spark):
    top_df = top_k_rows(make_skewed_df(spark, 3000), [desc("id")], 2, per=["key"])

    assert_same_rows(
        [row for row in top_df.collect() if row.key == 0], [(0, 2997, 1), (0, 2994, 2)]
    )
    assert "row_number(), 2, Partial" in get_physical_plan(top_df)


@pytest.mark.parametrize(
    "width, more_than", [(1000, 2), (8, 0), (8, 3), (8, 10), (2, 3)]
)
def test_count_pairs_matches_brute_force(spark, width, more_than):
    members = generate_random_groups(width + more_than)
    counts = Counter((a, b) for _, a, b in brute_force_pairs(members))
    pairs_df = cooccurrence.count_pairs(
        create_local_df(spark, members, "group bigint, item bigint"), more_than, width
    )

    assert_same_rows(
        pairs_df.collect(),
        [(*pair, count) for pair, count in counts.items() if count > more_than],
    )


@pytest.mark.parametrize("width, more_than", [(1000, 2), (12, 3)])
def test_count_bipartite_pairs_matches_brute_force(spark, width, more_than):
    left_rows = generate_random_groups(1)
    right_rows = [
        (group, 30 - item) for group, item in generate_random_groups(2) if group != 62
    ]
    right_items_by_group = group_values_by_key(right_rows)
    counts = Counter(
        (a, b) for group, a in set(left_rows) for b in right_items_by_group[group]
    )
    rows = [(group, item, None) for group, item in left_rows] + [
        (group, None, item) for group, item in right_rows
    ]
    pairs_df = cooccurrence.count_bipartite_pairs(
        create_local_df(spark, rows, "group bigint, a bigint, b bigint"),
        more_than,
        width,
    )

    assert_same_rows(
        pairs_df.collect(),
        [(*pair, count) for pair, count in counts.items() if count > more_than],
    )


def test_list_pairs_matches_brute_force(spark):
    members = generate_random_groups(5)
    expected = brute_force_pairs(members)
    pairs_df = cooccurrence.list_pairs(
        create_local_df(spark, members, "group bigint, item bigint"), width=8
    )

    assert_same_rows(pairs_df.collect(), expected)


def test_count_pairs_avoids_pair_explosion_for_group_with_all_items(spark):
    num_items = 300_000
    small_groups_df = spark.range(num_items).select(
        floor(col("id") / 2).alias("group"), col("id").alias("item")
    )
    all_items_df = small_groups_df.withColumn("group", lit(-1))
    pairs_df = cooccurrence.count_pairs(
        small_groups_df.union(all_items_df), more_than=1
    )

    assert pairs_df.groupBy(col("b") - col("a"), "shared").count().collect() == [
        (1, 2, num_items // 2)
    ]
