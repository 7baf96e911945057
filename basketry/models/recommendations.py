"""New products for each customer, from a factorization of all purchases (Cremonesi, Koren and Turrin, 2010).

A customer's taste is the sum of the factors of what they bought, and a product's score is its factors' dot product with
that taste.
"""

from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    get,
    lit,
    pandas_udf,
    posexplode,
    sort_array,
    sqrt,
    transform,
)

from basketry.models.factors import factorize, transformed
from basketry.models.links import MAX_BROADCAST_VALUES, vector_sum
from basketry.operators.ordering import with_window_columns
from basketry.sources.scratch import materialize, materialize_with_cleanup

# The most product vectors that are collected and broadcast at a time.
PRODUCTS_PER_BLOCK = 8192

# A last axis holds this much of a product's popularity. It decides where the factors say nothing.
POPULARITY_WEIGHT = 1e-3


def recommend_products(
    history: DataFrame, k: int = 10, dimensions: int = 24, tolerance: float = 0.03
) -> DataFrame:
    """For every customer in ``history`` (``user_id, product_id``), the ``k`` best products that they have not bought.

    These are the model's exact best over the whole catalogue. Products are offered in blocks, the longest vectors
    first, and a customer drops out once no shorter vector could reach their last score.
    """

    def recommend() -> DataFrame:
        # With a customer's purchases side by side, a task shuffles one taste for them instead of a vector for each.
        bought = materialize(
            history.select("user_id", "product_id")
            .dropna()
            .distinct()
            .hint("rebalance", "user_id")
        )
        products = _compute_product_factors(bought, dimensions, tolerance)
        taste = array_append(vector_sum(dimensions, lit(1.0)), 1.0).alias("taste")
        vectors = products.select("product_id", "vector")
        if vectors.count() * dimensions <= MAX_BROADCAST_VALUES:
            vectors = broadcast(vectors)
        tastes = materialize(
            bought.join(vectors, "product_id").groupBy("user_id").agg(taste)
        )
        users = tastes.withColumn(
            "best", array().cast("array<struct<loss: double, product_id: bigint>>")
        )
        for number in count():
            block = products.where(col("block") == number)
            if not (
                rows := block.orderBy("position")
                .select("product_id", "offer", "length")
                .collect()
            ):
                break
            users = materialize(
                _merge_block_top_k(users, bought.join(block, "product_id"), rows, k)
            )
        ranked = users.select("user_id", posexplode("best"))
        score = (-col("col.loss")).alias("score")
        return ranked.select(
            "user_id", (col("pos") + 1).alias("rank_no"), "col.product_id", score
        )

    return materialize_with_cleanup(history.sparkSession, recommend)


def _compute_product_factors(
    bought: DataFrame, dimensions: int, tolerance: float
) -> DataFrame:
    """Per product, the ``vector`` that it adds to a taste, the ``offer`` that is scored, and its place in a block."""
    factors = factorize(
        bought.toDF("group", "item"), dimensions, smoothing=3.0, tolerance=tolerance
    )
    trust = np.divide(
        factors.weights,
        factors.values,
        out=np.zeros(dimensions),
        where=factors.weights > 0,
    )
    learned = transformed(factors.vectors, np.diag(np.sqrt(trust))).withColumnRenamed(
        "item", "product_id"
    )

    def scaled(power: int) -> Column:
        known = transform("vector", lambda value: value * col("scale") ** power)
        return coalesce(known, array_repeat(lit(0.0), dimensions))

    popularity = POPULARITY_WEIGHT * col("count") / bought.count()
    products = materialize(
        bought.groupBy("product_id")
        .count()
        .join(learned, "product_id", "left")
        .select(
            "product_id",
            scaled(1).alias("vector"),
            array_append(scaled(-1), popularity).alias("offer"),
        )
        .withColumn("length", _l2_norm("offer"))
    )
    ranked = with_window_columns(
        products.withColumn("longest_first", -col("length")),
        [],
        ["longest_first", "product_id"],
    )
    place = col("position") - 1
    return materialize(
        ranked.withColumns(
            {
                "block": floor(place / PRODUCTS_PER_BLOCK),
                "position": place % PRODUCTS_PER_BLOCK,
            }
        )
    )


def _merge_block_top_k(
    users: DataFrame, owned: DataFrame, block: list, k: int
) -> DataFrame:
    """Merge a block's best new products into each customer's ``best``, which is sorted by negated score."""
    ids, offers, lengths = zip(*block, strict=True)
    shared = users.sparkSession.sparkContext.broadcast(
        (np.array(ids), np.array(offers))
    )

    @pandas_udf(users.schema["best"].dataType)
    def best_of_block(tastes: pd.Series, held: pd.Series) -> pd.Series:
        product_ids, vectors = shared.value

        def best(taste: np.ndarray, places: np.ndarray) -> list[dict]:
            losses = vectors @ -taste
            losses[places] = np.inf
            chosen = np.argpartition(losses, min(k, len(losses) - 1))[:k]
            return [
                {"loss": losses[at], "product_id": product_ids[at]}
                for at in chosen
                if losses[at] < np.inf
            ]

        return pd.Series(map(best, tastes, held), dtype=object)

    may_gain = coalesce(
        _l2_norm("taste") * max(lengths) > -get("best", k - 1)["loss"], lit(True)
    )
    held = owned.groupBy("user_id").agg(collect_list("position").alias("held"))
    merged = F.slice(
        sort_array(concat("best", best_of_block("taste", coalesce("held", array())))),
        1,
        k,
    )
    offered = (
        users.where(may_gain)
        .join(held, "user_id", "left")
        .withColumn("best", merged)
        .drop("held")
    )
    return offered.unionByName(users.where(~may_gain))


def _l2_norm(vector: str) -> Column:
    return sqrt(
        aggregate(vector, lit(0.0), lambda squares, value: squares + value * value)
    )
