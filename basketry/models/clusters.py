"""Customer segmentation by k-means on each customer's share of order lines per department."""

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    element_at,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    sqrt,
    struct,
    transform,
    try_element_at,
    zeroifnull,
    zip_with,
)

from basketry.operators.ordering import with_window_columns, top_k_rows
from basketry.session import map_concurrently
from basketry.sources.scratch import materialize


@dataclass(frozen=True)
class CustomerClusters:
    """``members`` has one row per customer. ``profiles`` has each cluster's size and mean share per department."""

    members: DataFrame
    profiles: DataFrame


def cluster_customers(
    items: DataFrame, products: DataFrame, k: int = 8, restarts: int = 3
) -> CustomerClusters:
    """Group customers into ``k`` clusters, keeping the lowest-cost model of ``restarts`` differently seeded runs."""
    departments = _index_departments(products)
    users = materialize(_compute_department_shares(items, products, departments))
    vectors = users.withColumn("features", array_to_vector("shares"))

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=k, seed=seed, maxIter=100, tol=1e-3, predictionCol="cluster_id"
        ).fit(vectors)

    if users.isEmpty():
        assignments = users.withColumn("cluster_id", lit(0))
    else:
        best_model = min(
            map_concurrently(users.sparkSession, fit, range(restarts)),
            key=lambda m: m.summary.trainingCost,
        )
        assignments = _fill_empty_clusters(
            materialize(best_model.transform(vectors).drop("features")), k
        )

    centroids = materialize(_compute_centroids(assignments))
    members = _with_centroid_distance(assignments, centroids).select(
        "user_id", "line_count", "cluster_id", "distance"
    )
    profiles = (
        centroids.select(
            "cluster_id",
            "user_count",
            posexplode("centre").alias("position", "mean_share"),
        )
        .join(departments, "position", "left")
        .select("cluster_id", "user_count", "department_id", "mean_share")
    )
    return CustomerClusters(members, profiles)


def _index_departments(products: DataFrame) -> DataFrame:
    """Assign each department a feature index, starting at 1. Index 0 is reserved for lines without a department."""
    departments = products.select("department_id").dropna().distinct()
    return materialize(
        with_window_columns(departments, [], ["department_id"]).select(
            "department_id", "position"
        )
    )


def _compute_department_shares(
    items: DataFrame, products: DataFrame, departments: DataFrame
) -> DataFrame:
    product_positions = products.join(departments, "department_id").select(
        "product_id", "position"
    )
    line_counts = (
        items.filter(col("user_id").isNotNull())
        .join(materialize(product_positions), "product_id", "left")
        .groupBy("user_id", zeroifnull("position").alias("position"))
        .count()
    )
    lines_by_position = map_from_entries(collect_list(struct("position", "count")))
    users = line_counts.groupBy("user_id").agg(
        F.sum("count").alias("line_count"), lines_by_position.alias("lines")
    )
    positions = sequence(lit(0).cast("bigint"), lit(departments.count()))
    shares = transform(
        positions,
        lambda pos: zeroifnull(try_element_at("lines", pos)) / col("line_count"),
    )
    return users.select("user_id", "line_count", shares.alias("shares"))


def _compute_centroids(assignments: DataFrame) -> DataFrame:
    mean = vector_to_array(Summarizer.mean(array_to_vector(col("shares"))))
    return assignments.groupBy("cluster_id").agg(
        count("*").alias("user_count"), mean.alias("centre")
    )


def _with_centroid_distance(assignments: DataFrame, centroids: DataFrame) -> DataFrame:
    squared_diffs = zip_with(
        "shares", "centre", lambda share, mean: (share - mean) * (share - mean)
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return assignments.join(centroids, "cluster_id").withColumn("distance", distance)


def _fill_empty_clusters(assignments: DataFrame, k: int) -> DataFrame:
    """Reassign the vectors farthest from their centroids to empty clusters, which arise if many customers are alike."""
    used_ids = {
        row.cluster_id for row in assignments.select("cluster_id").distinct().collect()
    }
    empty_ids = [cluster_id for cluster_id in range(k) if cluster_id not in used_ids]
    if not empty_ids:
        return assignments
    vectors = _with_centroid_distance(
        assignments.select("cluster_id", "shares").distinct(),
        materialize(_compute_centroids(assignments)),
    )
    nearest = top_k_rows(vectors, ["distance", "shares"], 1, per=["cluster_id"])
    farthest = top_k_rows(
        vectors.join(nearest, "shares", "left_anti"),
        [desc("distance"), "shares"],
        len(empty_ids),
    )
    new_clusters = materialize(
        farthest.select(
            "shares", element_at(lit(empty_ids), col("rank_no")).alias("new_cluster")
        )
    )
    reassigned = assignments.join(new_clusters, "shares", "left").withColumn(
        "cluster_id", coalesce("new_cluster", "cluster_id")
    )
    return reassigned.drop("new_cluster")
