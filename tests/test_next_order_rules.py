"""Tests that next-order rules shuffle baskets rather than lines and stay exact for edge cases and very large orders."""

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, floor

from basketry.operators.baskets import next_order_rules
from basketry.operators.cooccurrence import MAX_GROUP_WIDTH, count_bipartite_pairs
from basketry.operators.sequences import (
    build_basket_sequence,
    compute_basket_transitions,
)
from basketry.session import create_local_df
from tests.comparison import assert_same_rows, get_physical_plan

ORDERS = "order_id bigint, user_id bigint, order_number int"
LINES = "order_id bigint, product_id bigint"
ARRAY_PAIR_SCHEMA = "group bigint, a array<bigint>, b array<bigint>"


def shuffled_rows(rows) -> int:
    """Execute the DataFrame ``rows`` and return the total number of shuffle records written."""

    def count_shuffle_records(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_shuffle_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count_shuffle_records(node.plan())
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return records_written + sum(
            count_shuffle_records(node.children().apply(i))
            for i in range(node.children().size())
        )

    rows.collect()
    return count_shuffle_records(rows._jdf.queryExecution().executedPlan())


def test_lines_are_shuffled_only_once(spark, monkeypatch):
    row_id, line_count = col("id"), 20_000
    orders = (
        spark.range(1000)
        .select(row_id, row_id % 50, row_id)
        .toDF("order_id", "user_id", "order_number")
    )
    lines = (
        spark.range(line_count)
        .select(floor(row_id / 20), row_id % 20)
        .toDF("order_id", "product_id")
    )
    written_dfs = []
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: written_dfs.append(writer._df)
        or original_write(writer, path),
    )
    rules = next_order_rules(orders, lines)

    assert line_count < sum(map(shuffled_rows, [*written_dfs, rules])) < 2 * line_count
    assert_same_rows(
        rules.collect(), [(a, b, 950, 1.0, 1.0) for a in range(20) for b in range(20)]
    )


@pytest.mark.parametrize("repeats", [1, 2, MAX_GROUP_WIDTH])
def test_nulls_empty_orders_and_duplicate_lines_do_not_affect_rules(spark, repeats):
    orders = [
        (1, 7, 1),
        (2, 7, 2),
        (3, 7, 3),
        (4, 7, 3),
        (5, 7, None),
        (6, None, 1),
        (8, None, 2),
        (9, 8, 1),
    ]
    lines = [
        (1, 10),
        (2, None),
        (None, 10),
        (4, 20),
        (4, None),
        (5, 10),
        (6, 10),
        (8, 10),
        (9, 10),
        (99, 10),
    ]
    lines += [(3, 10), (3, 20)] * repeats
    rules = next_order_rules(
        create_local_df(spark, orders, ORDERS),
        create_local_df(spark, lines, LINES),
        more_than=0,
    )

    assert_same_rows(
        rules.collect(),
        [(10, 10, 1, 0.5, 1.0), (10, 20, 2, 1.0, 1.0), (20, 20, 1, 1.0, 1.0)],
    )


def test_pairs_are_counted_without_shuffling_one_row_per_pair(spark):
    sample = random.Random(0).sample
    transitions = [
        (group_id, sample(range(2000), 30), sample(range(2000), 30))
        for group_id in range(200)
    ]
    counts = Counter(
        pair for _, *baskets in transitions for pair in itertools.product(*baskets)
    )
    pairs_df = count_bipartite_pairs(
        create_local_df(spark, transitions, ARRAY_PAIR_SCHEMA), more_than=1
    )

    assert shuffled_rows(pairs_df) < len(counts) / 20
    assert_same_rows(
        pairs_df.collect(),
        [(*pair, count) for pair, count in counts.items() if count > 1],
    )


def test_skewed_product_is_partitioned_by_group(spark):
    transitions = [(i, [0, 0, i % 100], [i % 3, 5, 5]) for i in range(600)] + [
        (600, [0], None),
        (601, [], [5]),
    ]
    counts = Counter(
        pair
        for _, a, b in transitions
        for pair in itertools.product(set(a), set(b or []))
    )
    pairs_df = count_bipartite_pairs(
        create_local_df(spark, transitions, ARRAY_PAIR_SCHEMA), more_than=0
    )

    assert "hashpartitioning(group" in get_physical_plan(pairs_df)
    assert_same_rows(
        pairs_df.collect(), [(*pair, count) for pair, count in counts.items()]
    )


@pytest.mark.parametrize("with_products", [False, True])
def test_list_output_matches_flag_output_and_is_bounded_for_large_orders(
    spark, with_products
):
    baskets = {
        1: range(MAX_GROUP_WIDTH),
        2: range(1, 3 * MAX_GROUP_WIDTH),
        3: range(MAX_GROUP_WIDTH),
    }
    lines = create_local_df(
        spark,
        [(order, product) for order in baskets for product in baskets[order]],
        LINES,
    )
    sequence = build_basket_sequence(
        create_local_df(spark, [(order, 7, order) for order in baskets], ORDERS),
        lines,
        with_products,
    )
    flag_rows, list_rows = (
        compute_basket_transitions(sequence, lines, as_lists).collect()
        for as_lists in (False, True)
    )

    for side in ("before", "after"):
        exploded_rows = [
            (row.order_id, row.user_id, product)
            for row in list_rows
            for product in row[side] or []
        ]
        assert_same_rows(exploded_rows, [row[:3] for row in flag_rows if row[side]])
        assert max(len(row[side] or []) for row in list_rows) == MAX_GROUP_WIDTH
