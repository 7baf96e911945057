"""Per-customer order sequences, the basis for all next-order analysis.

A shared guest account can hold a large share of all orders, so this module avoids plain per-customer windows, which
would be skewed.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_set,
    inline,
    isnull,
    lag,
    lit,
    struct,
    when,
)

from basketry.operators.cooccurrence import MAX_GROUP_WIDTH
from basketry.operators.ordering import (
    MAX_WINDOW_ROWS,
    with_window_columns,
    scan_large_groups,
    scan_small_groups,
)
from basketry.operators.skew import (
    split_by_keys,
    split_large_groups,
    repartition_by_key,
)
from basketry.operators.star import ORDER_GAP_COLUMN
from basketry.sources.scratch import materialize


def build_order_sequence(
    orders: DataFrame, running: Sequence[str] = (), neighbours: Sequence[str] = ()
) -> DataFrame:
    """Apply ``with_window_columns`` per customer to the orders with a non-null ``user_id`` and ``order_number``.

    The window is ordered by ``order_number``, then ``order_id``. All input columns are materialized, so select only
    those you need.
    """
    valid_orders = materialize(orders.dropna(subset=["user_id", "order_number"]))
    return with_window_columns(
        valid_orders, ["user_id"], ["order_number", "order_id"], running, neighbours
    )


def build_order_timeline(orders: DataFrame) -> DataFrame:
    """Materialize the order sequence with day offsets. Orders have no dates, so ``day`` is the running sum of gaps.

    ``last_day`` is the day of the customer's latest order.
    """
    sequence = build_order_sequence(
        orders.select("order_id", "user_id", "order_number", ORDER_GAP_COLUMN),
        running=[ORDER_GAP_COLUMN],
    )
    return materialize(
        sequence.withColumnsRenamed(
            {
                f"running_{ORDER_GAP_COLUMN}": "day",
                f"total_{ORDER_GAP_COLUMN}": "last_day",
            }
        ).drop(ORDER_GAP_COLUMN)
    )


def build_basket_sequence(
    orders: DataFrame, lines: DataFrame, with_products: bool = False
) -> DataFrame:
    """Materialize the sequence of orders that contain a product, with ``previous_order_id`` and ``next_order_id``.

    ``with_products`` adds the arrays ``products`` and ``previous_products``, which are null for baskets with more than
    ``MAX_GROUP_WIDTH`` lines.
    """
    headers = orders.select("order_id", "user_id", "order_number")
    if not with_products:
        non_empty_order_ids = purchases(lines).select("order_id").distinct()
        return materialize(
            build_order_sequence(
                headers.join(non_empty_order_ids, "order_id"), neighbours=["order_id"]
            )
        )
    small_baskets, *large_basket_dfs = _collect_product_lists(lines)
    baskets = headers.join(small_baskets, "order_id")
    for df in large_basket_dfs:
        large_orders = headers.join(df.select("order_id").distinct(), "order_id")
        baskets = baskets.unionByName(large_orders, allowMissingColumns=True)
    return materialize(
        build_order_sequence(baskets, neighbours=["order_id", "products"]).drop(
            "next_products"
        )
    )


def compute_basket_transitions(
    sequence: DataFrame, lines: DataFrame, as_lists: bool = False
) -> DataFrame:
    """Compare the products in consecutive baskets of :func:`build_basket_sequence`.

    Returns one row per transition (keyed by the later ``order_id``) and product in either basket, with the flags
    ``before`` and ``after``. ``as_lists`` returns the same information without shuffling by transition, for callers
    that do their own grouping. Each row then has an array of up to ``MAX_GROUP_WIDTH`` products in ``before``,
    ``after`` or both, with no duplicates on either side of a transition. If ``sequence`` already has the product arrays
    of both baskets, the transition is a single row and needs no join to ``lines``.
    """
    earlier = struct(col("next_order_id").alias("step"), lit(True).alias("is_earlier"))
    later = struct(
        when(col("position") > 1, col("order_id")).alias("step"),
        lit(False).alias("is_earlier"),
    )

    def explode_transitions(df: DataFrame) -> DataFrame:
        exploded = df.join(sequence.drop("products"), "order_id").select(
            "*", inline(array(earlier, later))
        )
        return exploded.filter(col("step").isNotNull())

    transition_id = col("step").alias("order_id")
    is_earlier = col("is_earlier")

    def build_list_transitions(*product_list_dfs: DataFrame) -> DataFrame:
        transitions = reduce(
            DataFrame.union, map(explode_transitions, product_list_dfs)
        )
        before, after = (
            when(condition, col("products")) for condition in (is_earlier, ~is_earlier)
        )
        return transitions.select(
            transition_id, "user_id", before.alias("before"), after.alias("after")
        )

    if as_lists and "products" in sequence.columns:
        list_cols = col("previous_products").alias("before"), col("products").alias(
            "after"
        )
        precomputed = sequence.filter(col("position") > 1).select(
            "order_id", "user_id", *list_cols
        )
        _, large_basket_lines = split_by_keys(
            purchases(lines), sequence.filter(isnull("products")).select("order_id")
        )
        return (
            precomputed
            if large_basket_lines is None
            else precomputed.union(
                build_list_transitions(_to_singleton_lists(large_basket_lines))
            )
        )
    if as_lists:
        return build_list_transitions(*_collect_product_lists(lines))
    return (
        repartition_by_key(explode_transitions(purchases(lines)), "step", "product_id")
        .groupBy(transition_id, "user_id", "product_id")
        .agg(bool_or(is_earlier).alias("before"), bool_or(~is_earlier).alias("after"))
    )


def summarise_purchase_sequences(
    lines: DataFrame,
    sequence: DataFrame,
    summarise: Callable[[DataFrame], DataFrame],
    neighbours: Sequence[str] = (),
    max_window_rows: int = MAX_WINDOW_ROWS,
) -> DataFrame:
    """Order each customer's purchases of each product by a materialized ``sequence`` and apply ``summarise``.

    ``summarise`` receives the columns of ``with_window_columns`` per customer and product. The ``position`` and
    ``group_size`` of ``sequence`` are renamed to ``nth_order`` and ``user_orders``. Customers with more than
    ``max_window_rows`` orders are processed separately, so that for all others the summary reuses the window's shuffle.
    """
    orders = sequence.withColumnsRenamed(
        {"position": "nth_order", "group_size": "user_orders"}
    )
    orders = orders.select(
        "order_id", "user_id", "nth_order", "user_orders", *neighbours
    )
    key = ["user_id", "product_id"]
    is_large = col("user_orders") > max_window_rows

    def scan_and_summarise(
        scan_fn: Callable[..., DataFrame], order_subset: DataFrame, *partition_cols: str
    ) -> DataFrame:
        user_purchases = repartition_by_key(
            purchases(lines).join(order_subset, "order_id").drop("order_id"),
            *partition_cols,
        )
        # The sort required by the scan also makes duplicate lines adjacent, so deduplication needs no hash table.
        previous_nth_order = lag("nth_order", default=0).over(
            Window.partitionBy(*partition_cols).orderBy("nth_order")
        )
        deduplicated = (
            user_purchases.withColumn("is_new", previous_nth_order < col("nth_order"))
            .filter("is_new")
            .drop("is_new")
        )
        return summarise(scan_fn(deduplicated, key, ["nth_order"], (), neighbours))

    small_group_summary = scan_and_summarise(
        scan_small_groups, orders.filter(~is_large), *key
    )
    large_group_orders = orders.filter(is_large)
    return (
        small_group_summary
        if large_group_orders.isEmpty()
        else small_group_summary.unionByName(
            scan_and_summarise(scan_large_groups, large_group_orders, *key, "nth_order")
        )
    )


def purchases(lines: DataFrame) -> DataFrame:
    """Select ``order_id, product_id`` where both are non-null. Duplicates are left for the next aggregation."""
    return lines.select("order_id", "product_id").filter(
        col("order_id").isNotNull() & col("product_id").isNotNull()
    )


def _collect_product_lists(lines: DataFrame) -> list[DataFrame]:
    """Return ``order_id, products`` with one row per basket, or per product for orders over ``MAX_GROUP_WIDTH`` lines.

    Small and large baskets are returned as separate DataFrames, so that a join on ``order_id`` reuses the shuffle of
    the first and can split skewed partitions of the second. The second is omitted if there are no large baskets.
    """
    small_basket_lines, large_basket_lines = split_large_groups(
        purchases(lines), ["order_id"], MAX_GROUP_WIDTH
    )
    small_baskets = (
        repartition_by_key(small_basket_lines, "order_id")
        .groupBy("order_id")
        .agg(collect_set("product_id").alias("products"))
    )
    return (
        [small_baskets]
        if large_basket_lines is None
        else [small_baskets, _to_singleton_lists(large_basket_lines)]
    )


def _to_singleton_lists(df: DataFrame) -> DataFrame:
    return df.distinct().select("order_id", array("product_id").alias("products"))
