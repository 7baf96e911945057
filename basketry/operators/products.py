"""Product-level performance reports. ``items`` is the result of ``order_items``.

Passing ``totals``, the precomputed ``LineTotals`` of ``items``, lets a report avoid rescanning the order lines.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    struct,
    try_divide,
    when,
)

from basketry.functions.labels import HIGH_FREQUENCY_MIN_ORDERS
from basketry.functions.measures import first_count, line_count_aggs, reorder_rate
from basketry.operators.baskets import top_related_products
from basketry.operators.ordering import MAX_WINDOW_ROWS, with_window_columns, top_k_rows
from basketry.operators.sales import BuyerTotals, LineTotals, compute_buyer_counts
from basketry.operators.sequences import (
    build_basket_sequence,
    compute_basket_transitions,
    build_order_timeline,
    summarise_purchase_sequences,
    purchases,
)
from basketry.operators.skew import join_many_to_many, repartition_by_key
from basketry.operators.star import dim_users, with_categories
from basketry.sources.scratch import materialize

# Cumulative percentage of all order lines covered by class A, and by classes A and B combined.
ABC_THRESHOLD_PERCENTAGES = (80, 95)


def best_sellers(
    items: DataFrame, products: DataFrame, k: int = 10, totals: LineTotals | None = None
) -> DataFrame:
    """Return the top ``k`` products by line count, with their share of all lines."""
    sales = (
        _aggregate_product_sales(items, totals=totals)
        if totals
        else materialize(_aggregate_product_sales(items))
    )
    top_products = top_k_rows(sales, [desc("line_count"), "product_id"], k)
    line_share = col("line_count") / sales.agg(F.sum("line_count")).scalar()
    return _with_product_name(top_products, products).select(
        "rank_no",
        "product_id",
        "product_name",
        "line_count",
        line_share.alias("line_share"),
    )


def best_sellers_by_department(
    items: DataFrame, catalogue: DataFrame, k: int = 10
) -> DataFrame:
    """Return each department's top ``k`` products by line count, with their share of the department's lines."""
    sales = materialize(with_categories(_aggregate_product_sales(items), catalogue))
    totals = sales.groupBy("department").agg(
        F.sum("line_count").alias("department_lines")
    )
    top_products = top_k_rows(
        sales, [desc("line_count"), "product_id"], k, per=["department"]
    )
    department_share = (col("line_count") / col("department_lines")).alias(
        "department_share"
    )
    return top_products.join(totals, "department").select(
        "department",
        "rank_no",
        "product_id",
        "product_name",
        "line_count",
        department_share,
    )


def first_in_cart(
    items: DataFrame, products: DataFrame, k: int = 10, totals: LineTotals | None = None
) -> DataFrame:
    """Return the ``k`` products most often added to the cart first, which are the ones that drive shop visits."""
    counts = _aggregate_product_sales(items, first_count(), totals=totals)
    top_products = top_k_rows(
        counts.filter(col("first_count") > 0), [desc("first_count"), "product_id"], k
    )
    first_share = (col("first_count") / col("line_count")).alias("first_share")
    return _with_product_name(top_products, products).select(
        "rank_no",
        "product_id",
        "product_name",
        "first_count",
        "line_count",
        first_share,
    )


def product_reorder_rate(
    items: DataFrame,
    products: DataFrame,
    min_lines: int = 10,
    totals: LineTotals | None = None,
) -> DataFrame:
    """Compute the reorder rate of each product with at least ``min_lines`` lines; smaller samples are unreliable."""
    sales = _aggregate_product_sales(items, totals=totals).filter(
        col("line_count") >= min_lines
    )
    return _with_product_name(sales, products).select(
        "product_id", "product_name", "line_count", "reordered_lines", reorder_rate()
    )


def product_abc_classes(items: DataFrame, products: DataFrame) -> DataFrame:
    """Rank all listed products by line count and classify them as 'A' (core), 'B', 'C' (long tail) or 'unsold'."""
    sales = (
        products.join(_aggregate_product_sales(items), "product_id", "left")
        .select("product_id", "line_count")
        .fillna(0)
    )
    sales_with_sort_key = materialize(sales).withColumn(
        "most_first", -col("line_count")
    )
    ranked = with_window_columns(
        sales_with_sort_key, [], ["most_first", "product_id"], running=["line_count"]
    )
    line_count = col("line_count")
    running_lines = col("running_line_count")
    total_lines = col("total_line_count")
    within_a, within_b = (
        100 * (running_lines - line_count) < percentage * total_lines
        for percentage in ABC_THRESHOLD_PERCENTAGES
    )
    return ranked.select(
        "product_id",
        line_count,
        col("position").alias("rank_no"),
        try_divide(running_lines, total_lines).alias("cumulative_share"),
        when(line_count == 0, "unsold")
        .when(within_a, "A")
        .when(within_b, "B")
        .otherwise("C")
        .alias("abc_class"),
    )


def item_deep_dive(
    items: DataFrame,
    pairs: DataFrame,
    products: DataFrame,
    buyer_totals: BuyerTotals | None = None,
) -> DataFrame:
    """Return one drill-down row per sold product, with its top related product from the market basket fact ``pairs``.

    Passing ``buyer_totals``, the result of ``compute_buyer_totals`` on ``items``, avoids rescanning the order lines.
    """
    counts = (
        buyer_totals.products
        if buyer_totals
        else compute_buyer_counts(items, "product_id")
    )
    measures = counts.select(
        "product_id", "order_count", "buyer_count", reorder_rate(), "avg_cart_position"
    )
    top_related = top_related_products(pairs, products, 1).select(
        "product_id",
        col("companion_id").alias("top_companion_id"),
        "items_bought_together",
    )
    named_measures = _with_product_name(measures, products).select(
        "product_id", "product_name", *measures.columns[1:]
    )
    return named_measures.join(top_related, "product_id", "left")


def repurchase_intervals(
    orders: DataFrame, lines: DataFrame, max_window_rows: int = MAX_WINDOW_ROWS
) -> DataFrame:
    """Return ``user_id, product_id, days`` for each repeat purchase, where ``days`` is the gap since the last one."""

    def compute_intervals(purchase_sequences: DataFrame) -> DataFrame:
        days = col("day") - col("previous_day")
        return purchase_sequences.filter(col("position") > 1).select(
            "user_id", "product_id", days.alias("days")
        )

    return summarise_purchase_sequences(
        lines, build_order_timeline(orders), compute_intervals, ["day"], max_window_rows
    )


def product_repurchase_interval(intervals: DataFrame) -> DataFrame:
    """Compute the count, mean and exact median of :func:`repurchase_intervals` per product.

    The median comes from a running count over a histogram, so a best seller's intervals are never held in memory.
    """
    intervals = materialize(intervals)
    partitioned = repartition_by_key(intervals, "product_id", "user_id")
    summary = partitioned.groupBy("product_id").agg(
        count("*").alias("interval_count"),
        count_distinct("user_id").alias("repeat_buyers"),
        avg("days").alias("avg_days"),
    )
    histogram = materialize(intervals.groupBy("product_id", "days").count())
    running_count = col("running_count")
    total_count = col("total_count")
    medians = (
        with_window_columns(histogram, ["product_id"], ["days"], running=["count"])
        .filter(
            (2 * running_count >= total_count)
            & (2 * (running_count - col("count")) <= total_count)
        )
        .groupBy("product_id")
        .agg(avg("days").alias("median_days"))
    )
    return summary.join(medians, "product_id")


def product_substitutes(
    orders: DataFrame, lines: DataFrame, products: DataFrame, k: int = 3
) -> DataFrame:
    """Return each product's top ``k`` substitutes: same-aisle products added in the order where it is dropped."""
    transitions = compute_basket_transitions(
        build_basket_sequence(orders, lines), lines
    )
    product_aisles = products.select("product_id", "aisle_id").dropna()
    join_key = ["order_id", "aisle_id"]
    changes = repartition_by_key(
        transitions.filter(col("before") != col("after")).join(
            product_aisles, "product_id"
        ),
        *join_key
    )
    # In most transitions an aisle has only removals or only additions, which cannot form a substitution.
    has_removal, has_addition = (
        bool_or(flag).over(Window.partitionBy(*join_key))
        for flag in ("before", "after")
    )
    swap_candidates = materialize(
        changes.withColumn("swapped", has_removal & has_addition)
        .filter("swapped")
        .drop("swapped")
    )
    removed = swap_candidates.filter("before").select(
        "order_id", "aisle_id", "user_id", "product_id"
    )
    added = swap_candidates.filter("after").select(
        "order_id", "aisle_id", col("product_id").alias("substitute_id")
    )
    swap_counts = (
        repartition_by_key(
            join_many_to_many(removed, added, join_key),
            "product_id",
            "substitute_id",
            "user_id",
        )
        .groupBy("product_id", "substitute_id")
        .agg(
            count("*").alias("swap_count"),
            count_distinct("user_id").alias("user_count"),
        )
    )
    top_substitutes = top_k_rows(
        swap_counts, [desc("swap_count"), "substitute_id"], k, per=["product_id"]
    )
    return top_substitutes.select(
        "product_id", "rank_no", "substitute_id", "swap_count", "user_count"
    )


def product_retention(history: DataFrame) -> DataFrame:
    """Compute buyer retention per product from ``user_product_history`` rather than the source's reorder flag.

    The denominator is ``returning_buyers``: only those who ordered again after first buying it could repurchase it.
    """
    counts = history.groupBy("product_id").agg(
        count("*").alias("buyer_count"),
        count_if(col("last_seen") + col("orders_since") > col("first_seen")).alias(
            "returning_buyers"
        ),
        count_if(col("order_count") > 1).alias("repeat_buyers"),
    )
    return counts.withColumn(
        "retention_rate", try_divide("repeat_buyers", "returning_buyers")
    )


def gateway_products(
    orders: DataFrame, lines: DataFrame, products: DataFrame, min_customers: int = 5
) -> DataFrame:
    """Measure how each product in a customer's first basket is associated with becoming a high-frequency customer.

    ``lift`` is the product's ``loyal_rate`` divided by the rate across all customers who have a first basket.
    """
    first_orders = materialize(
        orders.dropna(subset=["user_id", "order_number"])
        .join(purchases(lines).select("order_id").distinct(), "order_id")
        .groupBy("user_id")
        .agg(F.min(struct("order_number", "order_id")).order_id.alias("order_id"))
        .join(dim_users(orders), "user_id")
        .select(
            "order_id",
            (col("total_lifetime_orders") >= HIGH_FREQUENCY_MIN_ORDERS)
            .cast("int")
            .alias("loyal"),
        )
    )
    loyalty_rates = (
        purchases(lines)
        .join(first_orders, "order_id")
        .distinct()
        .groupBy("product_id")
        .agg(count("*").alias("customer_count"), avg("loyal").alias("loyal_rate"))
        .filter(col("customer_count") >= min_customers)
    )
    lift = try_divide("loyal_rate", first_orders.agg(avg("loyal")).scalar()).alias(
        "lift"
    )
    return _with_product_name(loyalty_rates, products).select(
        "product_id", "product_name", "customer_count", "loyal_rate", lift
    )


def _aggregate_product_sales(
    items: DataFrame, *measures: Column, totals: LineTotals | None = None
) -> DataFrame:
    counts = (
        totals.products
        if totals
        else items.groupBy("product_id").agg(*line_count_aggs(), *measures)
    )
    return counts.filter(col("product_id").isNotNull())


def _with_product_name(df: DataFrame, products: DataFrame) -> DataFrame:
    return df.join(products.select("product_id", "product_name"), "product_id", "left")
