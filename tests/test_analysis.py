"""Test graph algorithms, approximate aggregations and large-group code paths against brute-force results."""

import itertools
import random
from collections import Counter, defaultdict

import pytest

from basketry import schemas
from basketry.dataset import open_dataset
from basketry.models import zones
from basketry.operators import baskets, graph, products, sketches
from basketry.queries import get_reference_sql
from basketry.session import create_local_df
from tests.comparison import assert_matches_sql, assert_same_rows, group_values_by_key


@pytest.fixture(params=["larger_sample_dir", "awkward_dir"])
def data(request, spark):
    return open_dataset(spark, request.getfixturevalue(request.param))


def test_cross_sell_matches_sql_for_small_and_large_baskets(spark, awkward_dir):
    data = open_dataset(spark, awkward_dir)
    related_products_df = baskets.top_related_products(
        baskets.fact_market_basket(data.lines), data.products
    )
    suggestions_df = baskets.cart_cross_sell(data.lines, related_products_df, width=4)
    assert_matches_sql(
        suggestions_df, awkward_dir, get_reference_sql("cart_cross_sell")
    )


def test_connected_components_on_long_shuffled_chain(spark):
    chain_nodes = random.Random(4).sample(range(-50, 150), 200)
    star_edges = [(1100, leaf) for leaf in range(1000, 1100)]
    edges_df = create_local_df(
        spark,
        [*itertools.pairwise(chain_nodes), *star_edges, (501, 500), (500, 501)],
        "a bigint, b bigint",
    )
    expected = (
        dict.fromkeys(chain_nodes, -50)
        | dict.fromkeys(range(1000, 1101), 1000)
        | {500: 500, 501: 500}
    )

    assert_same_rows(graph.connected_components(edges_df).collect(), expected.items())


def test_shelf_zones_recover_true_clusters_despite_best_seller(spark):
    rng = random.Random(5)
    clusters = [range(start, start + 8) for start in range(0, 48, 8)]
    best_seller_id = 100
    unsold_id = 101
    unplaceable_id = 102
    uncatalogued_id = 47
    lines = [
        (order_id, product_id)
        for order_id in range(900)
        for product_id in rng.sample(clusters[order_id % 6], 4)
    ]
    lines += [(order_id, best_seller_id) for order_id in range(0, 900, 5)] + [
        (None, 1),
        (1, None),
        lines[0],
    ]
    catalog = [(product_id, product_id // 8) for product_id in range(uncatalogued_id)]
    catalog += [(best_seller_id, 9), (unsold_id, 2), (unplaceable_id, None)]
    result_df = zones.shelf_zones(
        create_local_df(spark, lines, "order_id bigint, product_id bigint"),
        create_local_df(
            spark,
            [
                (product_id, None, aisle_id, None, None)
                for product_id, aisle_id in catalog
            ],
            schemas.PRODUCTS,
        ),
    )
    rows = {row.product_id: row for row in result_df.collect()}

    assert sorted(
        group_values_by_key((rows[p].zone_id, p) for p in range(48)).values(), key=min
    ) == [set(c) for c in clusters]
    assert (rows[unsold_id].placed_by, rows[unsold_id].zone_id) == (
        "aisle",
        rows[16].zone_id,
    )
    assert (rows[unplaceable_id].placed_by, rows[unplaceable_id].zone_id) == (
        "unplaced",
        None,
    )
    zone_sizes = Counter(row.zone_id for row in rows.values())
    assert all(
        rows[p].zone_size == zone_sizes[rows[p].zone_id] and rows[p].inside_share > 0.8
        for p in range(48)
    )


def test_approx_buyer_reach_is_close_to_exact_counts(data):
    catalog = {row.product_id: row for row in data.products.collect()}
    buyers, line_counts = defaultdict(set), Counter()
    for user_id, product_id in (
        data.items.select("user_id", "product_id").dropna().collect()
    ):
        rollup_groups = [
            (grain, catalog[product_id][f"{grain}_id"])
            for grain in ("aisle", "department")
            if product_id in catalog
        ]
        for group in [
            ("product", product_id),
            ("total", None),
            *(group for group in rollup_groups if group[1] is not None),
        ]:
            buyers[group].add(user_id)
            line_counts[group] += 1
    rows = sketches.approx_buyer_reach(data.items, data.products).collect()

    assert_same_rows(
        (row[:3] for row in rows),
        [(*group, count) for group, count in line_counts.items()],
    )
    assert all(
        row.approx_buyers == pytest.approx(len(buyers[row[:2]]), rel=0.05, abs=1)
        for row in rows
    )


def test_approx_quantiles_are_observed_values_within_rank_error(data):
    products_by_order = group_values_by_key(
        data.lines.select("order_id", "product_id").collect()
    )
    values_by_group = defaultdict(list)
    for order in data.orders.dropna(subset="order_dow").collect():
        if order.order_id in products_by_order:
            values_by_group[order.order_dow, "basket_size"].append(
                len(products_by_order[order.order_id])
            )
        if order.days_since_prior_order is not None:
            values_by_group[order.order_dow, "gap_days"].append(
                order.days_since_prior_order
            )
    rows = sketches.approx_basket_quantiles(data.orders, data.lines).collect()

    percentiles = (25, 50, 75, 90, 99)
    expected = [
        (*group, percentile, len(values))
        for group, values in values_by_group.items()
        for percentile in percentiles
    ]
    assert_same_rows((row[:4] for row in rows), expected)
    for weekday, measure, percentile, count, estimate in rows:
        values = values_by_group[weekday, measure]
        assert estimate in values
        assert (
            sum(value < estimate for value in values)
            <= (percentile / 100 + 0.002) * count + 1
        )
        assert (
            sum(value <= estimate for value in values)
            >= (percentile / 100 - 0.002) * count - 1
        )


@pytest.mark.parametrize("min_share, error", [(2e-4, 4e-5), (1e-3, 9e-4)])
def test_approx_heavy_pairs_are_within_error_bound(data, configure, min_share, error):
    configure({"spark.sql.shuffle.partitions": "2"})
    products_by_order = group_values_by_key(
        data.lines.select("order_id", "product_id").collect()
    )
    exact_counts = Counter(
        pair
        for basket in products_by_order.values()
        for pair in itertools.combinations(sorted(basket), 2)
    )
    total_pairs = exact_counts.total()
    rows = sketches.approx_heavy_pairs(data.lines, min_share, error).collect()

    assert {
        pair for pair, count in exact_counts.items() if count >= min_share * total_pairs
    } <= {row[:2] for row in rows}
    for row in rows:
        assert row.total_pairs == total_pairs
        assert abs(row.approx_count - exact_counts[row[:2]]) <= error * total_pairs
        assert exact_counts[row[:2]] >= (min_share - 2 * error) * total_pairs


def brute_force_similar_pairs(purchases) -> set:
    product_sets = sorted(
        (user_id, product_ids)
        for user_id, product_ids in group_values_by_key(purchases).items()
        if len(product_ids) >= 10
    )
    overlaps = (
        (a, b, len(x & y), len(x | y))
        for (a, x), (b, y) in itertools.combinations(product_sets, 2)
    )
    return {
        (a, b, intersection, intersection / union)
        for a, b, intersection, union in overlaps
        if 2 * intersection >= union
    }
