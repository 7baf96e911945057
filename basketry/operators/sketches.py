"""Approximate reports built on mergeable sketches, which use bounded memory regardless of data size."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    concat_ws,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
    split,
    struct,
)

from basketry.operators.baskets import basket_members, basket_sizes
from basketry.operators.cooccurrence import list_pairs
from basketry.operators.star import ORDER_GAP_COLUMN
from basketry.sources.scratch import materialize

# With m tracked items, Spark's frequent-items sketch has a count error of up to 2.625 / m of its input size, and may
# omit items with a count of up to twice that.
_FREQUENT_ITEMS_ERROR = 5.25


def approx_buyer_reach(
    items: DataFrame, products: DataFrame, precision: int = 13
) -> DataFrame:
    """Estimate distinct buyers per product, aisle, department and in total, with a standard error of about 1%.

    Lines are scanned once to build a HyperLogLog sketch per product. Coarser grains are unions of those sketches.
    """
    sketches = (
        items.dropna(subset=["user_id", "product_id"])
        .groupBy("product_id")
        .agg(
            count("*").alias("lines"),
            hll_sketch_agg("user_id", precision).alias("buyers"),
        )
    )
    keys_by_grain = {
        grain: col(f"{grain}_id") for grain in ("product", "aisle", "department")
    } | {"total": lit(None)}
    grain_structs = (
        struct(lit(grain).alias("grain"), key.cast("bigint").alias("group_id"))
        for grain, key in keys_by_grain.items()
    )
    buyer_estimate = hll_sketch_estimate(hll_union_agg("buyers"))
    return (
        sketches.join(products, "product_id", "left")
        .select(inline(array(*grain_structs)), "lines", "buyers")
        .filter(col("group_id").isNotNull() | (col("grain") == "total"))
        .groupBy("grain", "group_id")
        .agg(F.sum("lines").alias("line_count"), buyer_estimate.alias("approx_buyers"))
    )


def approx_basket_quantiles(
    orders: DataFrame,
    lines: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate percentiles of basket size and days between orders by day of week, without interpolation."""
    unpivoted = (
        orders.join(basket_sizes(lines), "order_id", "left")
        .select(
            "order_dow",
            col("basket_size").cast("double"),
            col(ORDER_GAP_COLUMN).alias("gap_days"),
        )
        .unpivot("order_dow", ["basket_size", "gap_days"], "measure", "value")
        .dropna()
    )
    quantiles = percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], ceil(1 / rank_error)
    )
    aggregated = unpivoted.groupBy("order_dow", "measure").agg(
        count("*").alias("value_count"), quantiles.alias("quantiles")
    )
    by_percentile = explode(map_from_arrays(lit(list(percentiles)), "quantiles"))
    return aggregated.select(
        "*", by_percentile.alias("percentile", "approx_value")
    ).select("order_dow", "measure", "percentile", "value_count", "approx_value")


def approx_heavy_pairs(
    lines: DataFrame, min_share: float = 2e-4, error: float = 4e-5
) -> DataFrame:
    """Find product pairs that make up at least ``min_share`` of ``total_pairs``, the number of pairs in all baskets.

    The count error is at most ``error * total_pairs``, so pairs with a share as low as ``min_share - 2 * error`` may
    also be returned. Infrequent products are pruned before pairing, and each task keeps a fixed-size sketch.
    """
    basket_size = col("basket_size")
    total_pairs = (
        basket_sizes(lines).agg(F.sum(basket_size * (basket_size - 1))).first()[0] or 0
    ) // 2
    members = basket_members(lines)
    frequent_items = materialize(
        members.groupBy("item").count().filter(col("count") >= min_share * total_pairs)
    )
    pairs = list_pairs(members.join(frequent_items, "item", "left_semi"))

    max_items_tracked = lit(ceil(_FREQUENT_ITEMS_ERROR / error))
    sketch = call_function(
        "approx_top_k", concat_ws(",", "a", "b"), max_items_tracked, max_items_tracked
    )
    per_task = (
        pairs.withColumn("task", spark_partition_id())
        .groupBy("task")
        .agg(sketch.alias("estimates"))
    )
    counts = (
        per_task.select(inline("estimates"))
        .groupBy("item")
        .agg(F.sum("count").alias("approx_count"))
    )
    product_ids = split("item", ",").cast("array<bigint>")
    return counts.filter(
        col("approx_count") >= (min_share - error) * total_pairs
    ).select(
        product_ids[0].alias("product_id_a"),
        product_ids[1].alias("product_id_b"),
        "approx_count",
        lit(total_pairs).cast("bigint").alias("total_pairs"),
    )
