"""Predict which previously purchased products a customer will reorder.

Features come only from 'prior' orders. Labels come from the customer's 'train' order, and predictions are made for
'test' orders, whose lines are withheld.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    log,
    log1p,
    when,
)

from basketry.functions.labels import PRIOR, TEST, TRAIN
from basketry.models.classifier import Classifier, fit_classifier, is_holdout_user
from basketry.operators.ordering import with_window_columns
from basketry.operators.sequences import purchases
from basketry.operators.skew import join_lookup, join_many_to_many, repartition_by_key
from basketry.sources.scratch import materialize

FEATURES = (
    "prior_share",
    "share_since_first",
    "log_times_bought",
    "log_orders",
    "log_orders_since",
    "user_repeat_rate",
    "product_repeat_rate",
    "log_product_buyers",
)

# Pseudo-count of first purchases added to each repeat rate, so that small samples cannot produce extreme rates.
RATE_SMOOTHING = 5


def build_reorder_candidates(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Build and materialize features for each customer-product pair in the prior orders.

    ``label`` indicates whether the product is in one of the customer's train orders, or is null without a train basket.
    """
    columns = [
        "order_id",
        "user_id",
        "order_category_id",
        col("order_number").cast("bigint"),
    ]
    orders = materialize(orders.filter(col("user_id").isNotNull()).select(*columns))
    history = materialize(_aggregate_purchase_history(orders, lines))

    times_bought = col("times")
    latest_number = col("latest_number")
    repeat_rate = (F.sum(times_bought) - count_if(times_bought > 0)) / (
        F.sum(times_bought) + RATE_SMOOTHING
    )
    product_features = history.groupBy("product_id").agg(
        repeat_rate.alias("product_repeat_rate"),
        log1p(count_if(times_bought > 0)).alias("log_product_buyers"),
    )
    # Skew is bounded here: even a shared guest account has only one row per product.
    by_user = repartition_by_key(history, "user_id")
    user_features = by_user.groupBy("user_id").agg(
        repeat_rate.alias("user_repeat_rate"),
        count_if(times_bought > 0).alias("user_examples"),
        bool_or("in_train").alias("labelled"),
    )
    user_order_stats = (
        orders.filter(col("order_category_id") == PRIOR)
        .groupBy("user_id")
        .agg(count("*").alias("orders"), F.max("order_number").alias("latest_number"))
    )
    derived_columns = {
        "label": when(col("labelled"), col("in_train").cast("int")),
        "prior_share": times_bought / col("orders"),
        "share_since_first": times_bought
        / greatest(latest_number - col("first_number") + 1, times_bought),
        "log_times_bought": log(times_bought),
        "log_orders": log("orders"),
        "log_orders_since": log1p(
            coalesce(latest_number - col("last_number"), col("orders") - times_bought)
        ),
    }
    return materialize(
        history.filter(times_bought > 0)
        .join(materialize(product_features), "product_id")
        .join(materialize(user_order_stats.join(user_features, "user_id")), "user_id")
        .withColumns(derived_columns)
        .select("user_id", "product_id", "user_examples", "label", *FEATURES)
    )


def validate_reorder_model(
    candidates: DataFrame, max_user_weight: int | None = None
) -> tuple[Classifier, DataFrame]:
    """Fit on 80% of the labelled customers, and return the model and its scores for all labelled rows."""
    labelled = candidates.filter(col("label").isNotNull()).withColumn(
        "held_out", is_holdout_user(col("user_id"))
    )
    model = fit_classifier(labelled.filter(~col("held_out")), FEATURES, max_user_weight)
    scored = labelled.withColumn("probability", model.probability())
    return model, scored.select(
        "user_id", "product_id", "prior_share", "label", "held_out", "probability"
    )


def fit_reorder_model(
    candidates: DataFrame, max_user_weight: int | None = None
) -> Classifier:
    """Fit on all labelled customers."""
    return fit_classifier(
        candidates.filter(col("label").isNotNull()), FEATURES, max_user_weight
    )


def predict_next_baskets(
    model: Classifier, candidates: DataFrame, orders: DataFrame
) -> DataFrame:
    """For each test order, rank all of the customer's previously purchased products by descending probability."""
    test_orders = materialize(
        orders.filter(col("order_category_id") == TEST).select("order_id", "user_id")
    )
    test_candidates = join_lookup(
        candidates, test_orders.select("user_id").distinct(), "user_id"
    )
    scored = test_candidates.withColumn("probability", model.probability())
    with_sort_key = scored.select(
        "user_id",
        "product_id",
        "prior_share",
        "probability",
        (-col("probability")).alias("doubt"),
    )
    ranked = with_window_columns(
        materialize(with_sort_key), ["user_id"], ["doubt", "product_id"]
    ).select(
        "product_id",
        "user_id",
        "prior_share",
        "probability",
        col("position").cast("int").alias("rank_no"),
    )
    return join_many_to_many(test_orders, materialize(ranked), ["user_id"]).select(
        "order_id", *ranked.columns
    )


def _aggregate_purchase_history(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return, per customer and product, the prior order count, first and last prior order number, and a train flag."""
    is_prior = col("order_category_id") == PRIOR
    is_train = col("order_category_id") == TRAIN
    prior_number = when(is_prior, col("order_number"))
    user_purchases = purchases(lines).join(
        orders.filter(is_prior | is_train), "order_id"
    )
    deduplicated = repartition_by_key(
        user_purchases, "user_id", "product_id"
    ).distinct()
    return deduplicated.groupBy("user_id", "product_id").agg(
        count_if(is_prior).alias("times"),
        F.min(prior_number).alias("first_number"),
        F.max(prior_number).alias("last_number"),
        bool_or(is_train).alias("in_train"),
    )
