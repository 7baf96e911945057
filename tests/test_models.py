"""Model tests: exact columns are checked against brute force, and predictions against held-out data."""

import random
import shutil
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col
from basketry.dataset import open_dataset
from basketry.functions.labels import PRIOR, TRAIN
from basketry.models import classifier, clusters, lapse, recommendations, reorder
from basketry.models.zones import shelf_zones
from basketry.queries import baskets
from basketry.session import create_local_df
from tests.comparison import assert_same_rows, group_values_by_key


class OrderHistory:
    """Orders and baskets from a data directory, collected into Python objects."""

    def __init__(self, spark, data_dir: str, is_realistic: bool):
        self.folder = data_dir
        self.is_realistic = is_realistic
        self.data = open_dataset(spark, data_dir)
        self.orders = self.data.orders.dropna(subset="user_id").collect()
        self.baskets = group_values_by_key(
            self.data.lines.select("order_id", "product_id").collect()
        )
        self.prior, self.train = (
            group_values_by_key(self.purchases(category)) for category in (PRIOR, TRAIN)
        )
        order_counts = Counter(
            order.user_id for order in self.orders if order.order_category_id == PRIOR
        )
        self.prior_share = {
            key: count / order_counts[key[0]]
            for key, count in Counter(self.purchases(PRIOR)).items()
        }

    def purchases(self, category: int) -> list[tuple]:
        category_orders = (
            order for order in self.orders if order.order_category_id == category
        )
        return [
            (order.user_id, product)
            for order in category_orders
            for product in self.baskets[order.order_id]
        ]


@pytest.fixture(scope="module", params=["larger_sample_dir", "awkward_dir"])
def history(request, spark) -> OrderHistory:
    return OrderHistory(
        spark,
        request.getfixturevalue(request.param),
        is_realistic=request.param != "awkward_dir",
    )


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    num_positive = (labels == 1).sum()
    num_negative = (labels == 0).sum()
    return (
        scores.rank()[labels == 1].sum() - num_positive * (num_positive + 1) / 2
    ) / (num_positive * num_negative)


def test_train_lines_do_not_leak_into_reorder_features(spark, awkward_dir):
    dataset = open_dataset(spark, awkward_dir)
    non_train_lines = dataset.lines.join(
        dataset.orders.where(col("order_category_id") == TRAIN), "order_id", "left_anti"
    )
    feature_dfs = [
        reorder.build_reorder_candidates(dataset.orders, lines).drop("label")
        for lines in (dataset.lines, non_train_lines)
    ]
    assert_same_rows(*(df.collect() for df in feature_dfs))


def test_future_orders_do_not_leak_into_lapse_features(spark, awkward_dir):
    orders = open_dataset(spark, awkward_dir).orders
    columns = ["order_id", "user_id", "avg_gap_so_far", *lapse.FEATURES]
    truncated_df = lapse.build_lapse_examples(
        orders.where(col("order_number") <= 4)
    ).select(columns)
    full_history_df = (
        lapse.build_lapse_examples(orders)
        .select(columns)
        .join(truncated_df, "order_id", "left_semi")
    )
    assert_same_rows(truncated_df.collect(), full_history_df.collect())


def test_classifier_caps_user_weight_and_round_trips_through_store(spark, store):
    typical_rows = [(label, float(label), 10) for label in (0, 1)] * 1000
    heavy_user_rows = [(label, 1.0 - label, 6000) for label in (0, 1)] * 3000
    examples = create_local_df(
        spark,
        typical_rows + heavy_user_rows,
        "label int, hint double, user_examples bigint",
    )
    model = classifier.fit_classifier(examples, ["hint"], max_user_weight=500)
    model.save(store, "model")

    assert (
        model.weights["hint"]
        > 0
        > classifier.fit_classifier(examples, ["hint"]).weights["hint"]
    )
    assert classifier.Classifier.load(store, "model") == model


def test_evaluate_scores_matches_rank_based_auc(spark):
    rng = random.Random(7)
    rows = [
        (int(rng.random() < score), score)
        for score in (rng.randrange(21) / 20 for _ in range(500))
    ]
    (metrics,) = classifier.evaluate_scores(
        create_local_df(spark, rows, "label int, guess double"), ["guess"]
    ).collect()

    labels, scores = map(pd.Series, zip(*rows, strict=True))
    assert metrics[1:] == pytest.approx(
        (500, scores.mean(), labels.mean(), area_under_roc(scores, labels))
    )


def test_recommendations_are_independent_of_block_size(spark, awkward_dir, monkeypatch):
    items = open_dataset(spark, awkward_dir).items
    scores = []
    for block_size in (10_000, 100):
        monkeypatch.setattr(recommendations, "PRODUCTS_PER_BLOCK", block_size)
        rows = recommendations.recommend_products(items, dimensions=3).collect()
        scores.append({row[:2]: row.score for row in rows})
    assert scores[0] == pytest.approx(scores[1])


@pytest.mark.parametrize("kinds", [1, 5, 8])
def test_each_distinct_customer_profile_gets_a_cluster_despite_many_duplicates(
    spark, kinds
):
    purchases = [(user, 0) for user in range(100, 400)] + [
        (profile_id, profile_id) for profile_id in range(kinds)
    ]
    items = create_local_df(spark, purchases, "user_id bigint, product_id bigint")
    products = create_local_df(
        spark,
        [(n, n or None) for n in range(8)],
        "product_id bigint, department_id bigint",
    )
    rows = clusters.cluster_customers(items, products, restarts=1).members.collect()

    assert len({row.cluster_id for row in rows}) == kinds
    assert max(row.distance for row in rows) == pytest.approx(0)


def test_shelf_zones_cover_co_purchased_products_with_higher_modularity_than_departments(
    spark, larger_sample_dir
):
    dataset = open_dataset(spark, larger_sample_dir)
    rows = baskets.shelf_zones(spark, larger_sample_dir).collect()
    products_by_order = group_values_by_key(
        dataset.lines.select("order_id", "product_id").collect()
    )
    multi_item_baskets = [
        basket for basket in products_by_order.values() if len(basket) > 1
    ]

    def compute_modularity(community_by_product: dict) -> float:
        community_counts = [
            Counter(map(community_by_product.get, basket))
            for basket in multi_item_baskets
        ]
        volumes = Counter(
            community_by_product.get(product)
            for basket in multi_item_baskets
            for product in basket
        )
        internal_weight = sum(
            n * (n - 1) / (counts.total() - 1)
            for counts in community_counts
            for n in counts.values()
        )
        return internal_weight / volumes.total() - sum(
            (volume / volumes.total()) ** 2 for volume in volumes.values()
        )

    zone_by_product = {
        row.product_id: row.zone_id for row in rows if row.placed_by == "baskets"
    }
    zone_sizes = Counter(zone_by_product.values()).values()
    assert zone_by_product.keys() == set().union(*multi_item_baskets)
    assert (
        len(zone_by_product) / 120
        <= min(zone_sizes)
        <= max(zone_sizes)
        <= len(zone_by_product) / 6
    )
    assert (
        compute_modularity(zone_by_product)
        > 0.18
        > 3
        * compute_modularity(
            dict(dataset.products.select("product_id", "department_id").collect())
        )
    )
