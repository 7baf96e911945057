"""Sales metrics for dashboards, by product and time. Orders have no prices, so order lines are a proxy for revenue.

``orders`` is the output of ``get_current_orders``, ``items`` of ``order_items`` and ``catalogue`` of ``dim_products``.
Shares are computed with windows over aggregated results, which have only one row per time slot or category.
Reports accept optional precomputed aggregates to avoid recomputing them: ``totals`` is :func:`line_totals` of
``items``, ``buyers`` is :func:`compute_buyer_totals` of ``items``, and ``per_user`` is :func:`compute_order_totals` of
``orders``.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    lit,
    rank,
    row_number,
    struct,
    try_divide,
    when,
)

from basketry.functions import labels
from basketry.functions.measures import (
    first_count,
    line_count_aggs,
    reorder_rate,
    share,
    line_count_rollup_aggs,
    total,
)
from basketry.operators.skew import repartition_by_key
from basketry.operators.star import (
    ORDER_GAP_COLUMN,
    dim_order_category,
    dim_users,
    with_categories,
)
from basketry.sources.scratch import materialize


class LineTotals(NamedTuple):
    """Line counts for ``users`` (with ``order_count``) and ``products`` (with ``first_count``), including null keys."""

    users: DataFrame
    products: DataFrame


class BuyerTotals(NamedTuple):
    """Distinct product counts for ``users``, and the output of :func:`compute_buyer_counts` for ``products``."""

    users: DataFrame
    products: DataFrame


def line_totals(items: DataFrame) -> LineTotals:
    """Count lines by customer and by product in one scan, and materialize the counts for reuse across reports."""
    preaggregated = _preaggregate_lines(
        items, [], first_count(), F.max("user_id").alias("user_id")
    )
    is_user_row = isnotnull("order_id")
    grouped = preaggregated.groupBy(
        is_user_row.alias("of_user"),
        when(is_user_row, col("user_id")).alias("user_id"),
        "product_id",
    )
    count_aggs = count("order_id").alias("order_count"), total("first_count").alias(
        "first_count"
    )
    counts = materialize(grouped.agg(*line_count_rollup_aggs(), *count_aggs))
    users = counts.filter("of_user").drop("of_user", "product_id", "first_count")
    # Materialize the product counts separately so that product reports do not scan one row per customer.
    return LineTotals(
        users,
        materialize(
            counts.filter(~col("of_user")).drop("of_user", "user_id", "order_count")
        ),
    )


def compute_buyer_counts(items: DataFrame, *keys: str) -> DataFrame:
    """Compute line counts, average cart position and distinct purchases, with one grouping set for each of ``keys``.

    Keys outside a row's grouping set are null. A product counts towards ``order_count`` once per order, and towards
    ``buyer_count`` once per non-null customer. Lines with a null product are excluded.
    """
    partition_cols = ["user_id", "product_id"]
    cart_position = col("add_to_cart_order")
    # An order has one customer, so a single sort deduplicates by both order and customer. Two distinct counts would
    # triple the number of rows.
    window = Window.partitionBy(*partition_cols).orderBy("order_id")
    ranked = repartition_by_key(
        items.filter(isnotnull("product_id")), *partition_cols
    ).withColumns(
        {"nth_line": row_number().over(window), "order_start": rank().over(window)}
    )
    return ranked.groupingSets([[key] for key in keys], *keys).agg(
        count_if(col("nth_line") == col("order_start")).alias("order_count"),
        count_if((col("nth_line") == 1) & isnotnull("user_id")).alias("buyer_count"),
        *line_count_aggs(),
        try_divide(F.sum(cart_position), count(cart_position)).alias(
            "avg_cart_position"
        ),
    )


def compute_buyer_totals(items: DataFrame) -> BuyerTotals:
    """Count buyers per product and products per customer in one scan, and materialize both for reuse across reports."""
    counts = materialize(compute_buyer_counts(items, "product_id", "user_id"))
    users = counts.filter(isnotnull("user_id")).select(
        "user_id", col("buyer_count").alias("products")
    )
    return BuyerTotals(users, counts.filter(isnotnull("product_id")).drop("user_id"))


def compute_order_totals(orders: DataFrame) -> DataFrame:
    """Count ``orders`` and order ``gaps``, and sum the gaps as ``days``, per ``user_id`` (including null)."""
    measures = (
        count("*").alias("orders"),
        F.sum(ORDER_GAP_COLUMN).alias("days"),
        count(ORDER_GAP_COLUMN).alias("gaps"),
    )
    return orders.groupBy("user_id").agg(*measures)


def with_line_counts(
    rows: DataFrame,
    lines: DataFrame,
    totals: LineTotals | None = None,
    key: str = "order_id",
) -> DataFrame:
    """Add ``line_count`` and ``reordered_lines`` to a DataFrame unique on ``key``; both are null if it has no lines.

    Lines are aggregated before the join to avoid fan-out: order measures count once and an order of any size stays a
    single row. If ``totals`` is given, ``key`` must be ``user_id``.
    """
    counts = (
        totals.users.drop("order_count")
        if totals
        else lines.groupBy(key).agg(*line_count_aggs())
    )
    return rows.join(counts, key, "left")


def compute_line_measures(
    items: DataFrame,
    *key: str,
    totals: LineTotals | None = None,
    buyers: BuyerTotals | None = None
) -> DataFrame:
    """Compute distinct ``products``, ``line_count``, ``reorder_rate`` and ``lines_per_order`` per ``key`` in one scan.

    If ``totals`` is given, ``key`` must be empty or ``user_id``, and a null ``user_id`` gets no row. ``items`` is then
    scanned only to count distinct products per customer, and not at all if ``buyers`` is also given.
    """
    if totals:
        if key:
            line_counts = totals.users.dropna(subset="user_id")
            product_counts = (buyers or compute_buyer_totals(items)).users
        else:
            line_counts = totals.users
            product_counts = totals.products.agg(count("product_id").alias("products"))
        preaggregated = line_counts.unionByName(
            product_counts, allowMissingColumns=True
        )
        product_count = total("products")
        lines_per_order = try_divide(F.sum("line_count"), F.sum("order_count"))
    else:
        order_level_cols = {
            name: when(isnotnull("order_id"), col(name))
            for name in ("line_count", "reordered_lines")
        }
        preaggregated = _preaggregate_lines(items, key).withColumns(order_level_cols)
        product_count = count("product_id")
        lines_per_order = avg("line_count")
    measures = product_count.alias("products"), lines_per_order.alias("lines_per_order")
    aggregated = preaggregated.groupBy(*key).agg(*measures, *line_count_rollup_aggs())
    return aggregated.select(
        *key, "products", "line_count", reorder_rate(), "lines_per_order"
    )


def executive_kpis(
    orders: DataFrame,
    items: DataFrame,
    totals: LineTotals | None = None,
    per_user: DataFrame | None = None,
) -> DataFrame:
    """Return the top-level KPIs as a single row."""
    order_kpis = (per_user or compute_order_totals(orders)).agg(
        total("orders").alias("order_count"),
        count("user_id").alias("user_count"),
        try_divide(F.sum("days"), F.sum("gaps")).alias("avg_days_between_orders"),
    )
    line_kpis = compute_line_measures(items, totals=totals).withColumnRenamed(
        "products", "products_sold"
    )
    columns = [
        "order_count",
        "user_count",
        *line_kpis.columns,
        "avg_days_between_orders",
    ]
    return order_kpis.unionByName(line_kpis, allowMissingColumns=True).agg(
        *(F.max(name).alias(name) for name in columns)
    )


def order_trend(orders: DataFrame) -> DataFrame:
    """Count orders and customers by day of week and hour."""
    slot_cols = ["order_dow", "order_hour_of_day"]
    slot_counts = (
        orders.dropna(subset=slot_cols)
        .groupBy(*slot_cols)
        .agg(
            count("*").alias("order_count"),
            count_distinct("user_id").alias("user_count"),
        )
    )
    return slot_counts.withColumn("order_share", share("order_count"))


def weekend_vs_weekday(orders: DataFrame, trend: DataFrame | None = None) -> DataFrame:
    """Count orders by day type, with a daily average so that two weekend days are comparable with five weekdays.

    If ``trend`` (:func:`order_trend` of the same orders) is given, it is aggregated instead of ``orders``.
    """
    if trend is None:
        trend = orders.filter(col("time_slot_id").isNotNull()).withColumn(
            "order_count", lit(1)
        )
    weekday = col("order_dow")
    daily_counts = trend.groupBy(weekday).agg(total("order_count").alias("count"))
    day_type_counts = daily_counts.groupBy(
        labels.day_type(weekday).alias("day_type")
    ).agg(
        F.sum("count").alias("order_count"),
        count_if(weekday.between(0, 6)).alias("day_count"),
    )
    return day_type_counts.withColumn(
        "orders_per_day", try_divide("order_count", "day_count")
    )


def department_daypart(
    items: DataFrame, catalogue: DataFrame, hourly: DataFrame | None = None
) -> DataFrame:
    """Count lines by department and time of day. A ``spike`` above 1 means the department over-indexes at that time.

    If ``hourly`` (:func:`category_hourly_performance` of the same lines) is given, it is aggregated instead of
    ``items``.
    """
    if hourly is None:
        items_with_slot = items.filter(col("time_slot_id").isNotNull())
        hourly = with_categories(items_with_slot, catalogue).withColumn(
            "line_count", lit(1)
        )
    daypart_counts = (
        hourly.groupBy(
            "department",
            labels.time_of_day(col("order_hour_of_day")).alias("time_of_day_name"),
        )
        .agg(total("line_count").alias("line_count"))
        .withColumn("department_share", share("line_count", "department"))
    )
    line_sum = F.sum("line_count")
    overall_share = line_sum.over(
        Window.partitionBy("time_of_day_name")
    ) / line_sum.over(Window.partitionBy())
    return daypart_counts.withColumn("spike", col("department_share") / overall_share)


def category_distribution(
    items: DataFrame, catalogue: DataFrame, totals: LineTotals | None = None
) -> DataFrame:
    """Count lines by department and aisle, with each aisle's share of the overall and department totals."""
    sales = _aggregate_product_sales(items, catalogue, totals)
    aisle_counts = sales.groupBy("department", "aisle").agg(
        total("line_count").alias("line_count")
    )
    return aisle_counts.withColumns(
        {
            "total_share": share("line_count"),
            "department_share": share("line_count", "department"),
        }
    )


def category_reorder_rate(
    items: DataFrame, catalogue: DataFrame, totals: LineTotals | None = None
) -> DataFrame:
    """Compute reorder rates by aisle, with department subtotals and a grand total. ``grain`` gives the rollup level."""
    rolled_up = (
        _aggregate_product_sales(items, catalogue, totals)
        .rollup("department", "aisle")
        .agg(*line_count_rollup_aggs())
    )
    grain = (
        when(col("department").isNull(), "total")
        .when(col("aisle").isNull(), "department")
        .otherwise("aisle")
    )
    return rolled_up.select(grain.alias("grain"), "*", reorder_rate())


def category_hourly_performance(items: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Compute order count, line count and reorder rate by department, aisle and hour of day."""
    categorized = with_categories(
        items.filter(col("time_slot_id").isNotNull()), catalogue
    )
    hourly_counts = (
        repartition_by_key(categorized, "order_id", "department", "aisle")
        .groupBy("department", "aisle", "order_hour_of_day")
        .agg(count_distinct("order_id").alias("order_count"), *line_count_aggs())
    )
    return hourly_counts.select("*", reorder_rate()).drop("reordered_lines")


def cart_position_reorders(items: DataFrame) -> DataFrame:
    """Compute the reorder rate by cart position, showing how far reorders are added ahead of new products."""
    position_counts = (
        items.filter(col("add_to_cart_order") >= 1)
        .groupBy("add_to_cart_order")
        .agg(*line_count_aggs())
    )
    return position_counts.select("*", reorder_rate())


def order_category_summary(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Summarise orders, customers, lines and order gaps for all four order categories, including empty ones."""
    count_cols = ["order_count", "user_count", "line_count"]
    category_stats = (
        with_line_counts(orders, lines)
        .groupBy("order_category_id")
        .agg(
            count("*").alias("order_count"),
            count_distinct("user_id").alias("user_count"),
            F.sum("line_count").alias("line_count"),
            F.sum(ORDER_GAP_COLUMN).alias("total_gap_days"),
            avg(ORDER_GAP_COLUMN).alias("avg_gap_days"),
        )
    )
    return (
        dim_order_category(orders.sparkSession)
        .join(category_stats, "order_category_id", "left")
        .fillna(0, count_cols)
    )


def dashboard_cube(
    orders: DataFrame, lines: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Compute exact measures for every combination of the segment, department and day type filters. Null means 'all'.

    A plain cube with two distinct counts would shuffle every line 24 times. Instead, each dimension is rolled up at a
    grain that needs no distinct count: departments per order, day types per customer, and segments last.
    """
    per_order = (
        with_categories(lines, catalogue)
        .groupingSets(
            [["order_id", "department"], ["order_id"]], "order_id", "department"
        )
        .agg(*line_count_aggs())
    )
    day_type = when(col("time_slot_id").isNull(), labels.UNKNOWN_LABEL).otherwise(
        labels.day_type(col("order_dow"))
    )
    dimensions = ["department", "day_type"]
    per_user = (
        per_order.join(
            orders.select("order_id", "user_id", day_type.alias("day_type")), "order_id"
        )
        .groupingSets(
            [["user_id", *dimensions], ["user_id", "department"]],
            "user_id",
            *dimensions,
        )
        .agg(count("*").alias("order_count"), *line_count_rollup_aggs())
    )
    cube = (
        per_user.join(
            dim_users(orders).select("user_id", "user_segment"), "user_id", "left"
        )
        .fillna(labels.UNKNOWN_LABEL, ["user_segment"])
        .groupingSets(
            [["user_segment", *dimensions], dimensions], "user_segment", *dimensions
        )
        .agg(
            F.sum("order_count").alias("order_count"),
            count("user_id").alias("user_count"),
            *line_count_rollup_aggs(),
        )
    )
    return cube.select("*", reorder_rate()).drop("reordered_lines")


def _preaggregate_lines(
    items: DataFrame, key: Sequence[str], *measures: Column
) -> DataFrame:
    """Aggregate line counts and ``measures`` per ``key``, by ``order_id`` and by ``product_id``; the other is null."""
    group_cols = [*key, "order_id", "product_id"]
    null_col = lit(None)
    grouping_sets = array(
        struct("order_id", null_col.alias("product_id")),
        struct(null_col.alias("order_id"), "product_id"),
    )
    expanded = items.select(
        *items.drop("order_id", "product_id").columns, inline(grouping_sets)
    )
    # Without a key, all lines of a best seller fall into one group, so rely on partial aggregation before the shuffle.
    return (
        (repartition_by_key(expanded, *group_cols) if key else expanded)
        .groupBy(*group_cols)
        .agg(*line_count_aggs(), *measures)
    )


def _aggregate_product_sales(
    items: DataFrame, catalogue: DataFrame, totals: LineTotals | None
) -> DataFrame:
    """Count lines per product and join its labels. Aggregating first keeps label strings out of the large shuffle."""
    return with_categories(
        (
            totals.products
            if totals
            else items.groupBy("product_id").agg(*line_count_aggs())
        ),
        catalogue,
    )
