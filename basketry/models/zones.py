"""Group products into a fixed number of shelf zones by community detection on the co-purchase graph.

Each basket adds an edge of weight 1 / (size - 1) between every pair of its products, but the edges are never
materialized. Instead, baskets are aggregated to counts per zone, which give each product's edge weight to every zone.
"""

import math
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    coalesce,
    col,
    desc,
    get,
    least,
    lit,
    pmod,
    rint,
    struct,
    transform,
    when,
)

from basketry.models.links import Links, link_items
from basketry.operators.baskets import basket_members
from basketry.operators.ordering import top_k_rows
from basketry.operators.skew import join_lookup
from basketry.sources.scratch import materialize, materialize_with_cleanup

# Each product skips about one in this many iterations. If all moved at once, neighbours would swap zones indefinitely.
RESTING = 4


def shelf_zones(
    lines: DataFrame,
    products: DataFrame,
    max_zones: int = 24,
    min_size_ratio: float = 0.2,
    resolution: float = 1.5,
    tolerance: float = 0.002,
) -> DataFrame:
    """Assign a shelf zone to every catalogue or co-purchased product, grouping products that are often bought together.

    Zones are initialized by department. Products then move to the zone with the highest modularity gain, until the
    total gain over two consecutive iterations is below ``tolerance``. A ``resolution`` above 1 keeps the best seller's
    zone from absorbing half of the catalogue. A zone with fewer than ``min_size_ratio`` times an even share of the
    products is removed and its products are reassigned.

    A zone is named after its anchor, the product that appears in the most baskets. ``placed_by`` is 'baskets' for every
    co-purchased product, and ``inside_share`` is the fraction of its edge weight within its own zone. Other products
    fall back to the zone of their aisle ('aisle'), or are 'unplaced' if the aisle has no co-purchased products.
    """

    def compute_zones() -> DataFrame:
        links = link_items(basket_members(lines), max_zones)
        assignments = materialize(_initialize_zones(links.items, products, max_zones))
        return _optimize_zones(
            links, assignments, max_zones, min_size_ratio, resolution, tolerance
        )

    all_products = materialize(
        products.join(
            materialize_with_cleanup(lines.sparkSession, compute_zones),
            "product_id",
            "full",
        )
    )
    placed_by = when(col("strength").isNotNull(), "baskets").when(
        col("aisle_zone").isNotNull(), "aisle"
    )
    assigned = materialize(
        join_lookup(
            all_products, _assign_aisle_zones(all_products), "aisle_id", "left"
        ).withColumns(
            {
                "zone": coalesce("zone", "aisle_zone"),
                "placed_by": placed_by.otherwise("unplaced"),
            }
        )
    )
    anchor = F.max(struct("strength", "product_id", "product_name"))
    summaries = assigned.groupBy("zone").agg(
        anchor.product_id.alias("zone_id"),
        anchor.product_name.alias("anchor_name"),
        F.count("*").alias("zone_size"),
    )
    return join_lookup(assigned, summaries, "zone", "left").select(
        "product_id",
        "product_name",
        "aisle_id",
        "zone_id",
        "anchor_name",
        "zone_size",
        "placed_by",
        "inside_share",
    )


def _initialize_zones(
    linked_items: DataFrame, products: DataFrame, num_zones: int
) -> DataFrame:
    """Return ``item, zone``. The largest departments get one zone each; all other products are assigned by hash."""
    item_departments = products.select(col("product_id").alias("item"), "department_id")
    items = materialize(
        linked_items.select("item").join(item_departments, "item", "left")
    )
    department_sizes = items.dropna().groupBy("department_id").count()
    top_departments = top_k_rows(
        department_sizes, [desc("count"), "department_id"], num_zones
    )
    zone = coalesce(col("rank_no") - 1, pmod(F.hash("item"), lit(num_zones)))
    return items.join(broadcast(top_departments), "department_id", "left").select(
        "item", zone.alias("zone")
    )


def _optimize_zones(
    links: Links,
    assignments: DataFrame,
    num_zones: int,
    min_size_ratio: float,
    resolution: float,
    tolerance: float,
) -> DataFrame:
    """Maximize modularity and return ``product_id, zone, strength, inside_share``. Collects only one row per zone."""
    internal_weight, active_zones, modularities = (
        get("pulls", col("zone")),
        set(range(num_zones)),
        [],
    )
    for iteration in count():
        state = materialize(_with_zone_weights(links, assignments, num_zones))
        zone_stats = (
            state.groupBy("zone")
            .agg(F.count("*"), F.sum("strength"), F.sum(internal_weight))
            .collect()
        )
        sizes, total_weight = {zone: size for zone, size, *_ in zone_stats}, sum(
            row[2] for row in zone_stats
        )
        shares = {zone: strength / total_weight for zone, _, strength, _ in zone_stats}
        modularities.append(
            sum(
                internal / total_weight - resolution * shares[zone] ** 2
                for zone, *_, internal in zone_stats
            )
        )
        if (
            not zone_stats
            or len(modularities) > 2
            and modularities[-1] - max(modularities[:-2]) < tolerance
        ):
            large_zones = {
                zone
                for zone in sizes
                if sizes[zone] >= min_size_ratio * sum(sizes.values()) / num_zones
            }
            if large_zones == sizes.keys():
                converged = state.select(
                    "item",
                    "zone",
                    "strength",
                    least(internal_weight / col("strength"), lit(1.0)),
                )
                return converged.toDF("product_id", "zone", "strength", "inside_share")
            active_zones, modularities = large_zones, []
        penalties = [
            resolution * shares.get(zone, 0.0) if zone in active_zones else math.inf
            for zone in range(num_zones)
        ]
        skip_update = (pmod(F.hash("item", lit(iteration)), lit(RESTING)) == 0) & col(
            "zone"
        ).isin(active_zones)
        new_zone = when(skip_update, col("zone")).otherwise(
            _best_zone(penalties, resolution / total_weight)
        )
        assignments = state.select("item", new_zone.alias("zone"))


def _with_zone_weights(
    links: Links, assignments: DataFrame, num_zones: int
) -> DataFrame:
    """Return ``item, zone, strength, pulls``: each product's total edge weight and its edge weight to each zone."""
    one_hot = array(*(col("zone") == zone for zone in range(num_zones))).cast(
        "array<double>"
    )
    sums = links.sums(assignments.select("item", one_hot.alias("vector")))
    items = (
        sums.join(links.items, "item")
        .join(assignments, "item")
        .withColumnRenamed("groups", "strength")
    )

    def zone_weight(total: Column, zone: Column) -> Column:
        # Round so that ties do not depend on floating-point summation order.
        return (
            rint(2**20 * (total - when(zone == col("zone"), col("own")).otherwise(0)))
            / 2**20
        )

    return items.select(
        "item", "zone", "strength", transform("sums", zone_weight).alias("pulls")
    )


def _best_zone(penalties: list[float], self_penalty: float) -> Column:
    """Return the zone with the highest modularity gain (actual minus expected weight). Ties keep the current zone."""
    strength = col("strength")

    def score_zone(weight: Column, zone: Column) -> Column:
        is_current = col("zone") == zone
        gain = weight - strength * (
            get(lit(penalties), zone)
            - when(is_current, strength * self_penalty).otherwise(0)
        )
        return struct(gain.alias("gain"), is_current.alias("stays"), zone.alias("zone"))

    return array_max(transform("pulls", score_zone))["zone"]


def _assign_aisle_zones(products: DataFrame) -> DataFrame:
    """Assign each aisle the zone where its product count most exceeds the count expected from the zone's size."""
    assigned = products.dropna(subset=["aisle_id", "zone"])
    zone_sizes = assigned.groupBy("zone").agg(F.count("*").alias("in_zone"))
    aisle_sizes = assigned.groupBy("aisle_id").agg(F.count("*").alias("in_aisle"))
    counts = (
        assigned.groupBy("aisle_id", "zone")
        .count()
        .join(zone_sizes, "zone")
        .join(aisle_sizes, "aisle_id")
    )
    residual = (
        col("count")
        - col("in_aisle") * col("in_zone") / assigned.agg(F.count("*")).scalar()
    )
    best_zone = F.max(struct("surplus", "zone")).zone
    return (
        counts.withColumn("surplus", residual)
        .groupBy("aisle_id")
        .agg(best_zone.alias("aisle_zone"))
    )
