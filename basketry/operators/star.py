"""Dimension and fact tables of the star schema. ``orders`` is always the output of ``get_current_orders``.

The current schema has separate fact tables at order and line grain, so that order measures are not repeated per line.
Functions ending in ``_v1`` build the original schema, with a single wide fact table, for reports that still use it.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from basketry.functions import labels
from basketry.operators.skew import join_lookup
from basketry.session import create_local_df

ORDER_GAP_COLUMN = "days_since_prior_order"


def dim_products(
    products: DataFrame, departments: DataFrame, aisles: DataFrame
) -> DataFrame:
    """Build the product dimension, with department and aisle formatted as report labels."""
    products_v1 = dim_products_v1(products, departments, aisles)
    return products_v1.withColumns(
        {name: labels.category_label(col(name)) for name in ("department", "aisle")}
    )


def dim_products_v1(
    products: DataFrame, departments: DataFrame, aisles: DataFrame
) -> DataFrame:
    """Build the v1 product dimension, with full department and aisle names (null if missing)."""
    return (
        products.join(
            departments.select("department_id", "department"), "department_id", "left"
        )
        .join(aisles.select("aisle_id", "aisle"), "aisle_id", "left")
        .select("product_id", "product_name", "department", "aisle")
    )


def dim_time_slot(
    orders: DataFrame, weekend_days: Sequence[int] = labels.WEEKEND_DAYS
) -> DataFrame:
    """Build the time slot dimension: each day of week and hour with orders, labelled by day type and time of day."""
    weekday = col("order_dow")
    hour = col("order_hour_of_day")
    slots = orders.select(weekday, hour).dropna().distinct()
    return slots.select(
        labels.time_slot_id(weekday, hour).alias("time_slot_id"),
        weekday,
        hour,
        labels.day_type(weekday, weekend_days).alias("day_type"),
        labels.time_of_day(hour).alias("time_of_day_name"),
    )


def dim_time_slot_v1(orders: DataFrame) -> DataFrame:
    """Build the v1 time slot dimension, which treats days 0 and 1 as the weekend."""
    return dim_time_slot(orders, labels.WEEKEND_DAYS_V1)


def dim_users(
    orders: DataFrame,
    high_threshold: int = labels.HIGH_FREQUENCY_MIN_ORDERS,
    medium_threshold: int = labels.MEDIUM_FREQUENCY_MIN_ORDERS,
) -> DataFrame:
    """Build the customer dimension, with order count, days between orders and frequency segment."""
    users = (
        orders.filter(col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            count("*").alias("total_lifetime_orders"),
            F.max("order_number").alias("max_order_sequence"),
            avg(ORDER_GAP_COLUMN).alias("avg_days_between_orders"),
            F.min(ORDER_GAP_COLUMN).alias("min_days_between_orders"),
            F.max(ORDER_GAP_COLUMN).alias("max_days_between_orders"),
            count(ORDER_GAP_COLUMN).alias("orders_with_gap_data"),
        )
    )
    return users.withColumn(
        "user_segment",
        labels.user_segment(
            col("total_lifetime_orders"), high_threshold, medium_threshold
        ),
    )


def dim_users_v1(orders: DataFrame) -> DataFrame:
    """Build the v1 customer dimension, with order count and highest order sequence number."""
    return dim_users(orders).select(
        "user_id", "total_lifetime_orders", "max_order_sequence"
    )


def dim_order_category(spark: SparkSession) -> DataFrame:
    """Build the static dimension of the four order categories."""
    return create_local_df(
        spark,
        labels.CATEGORY_NAMES.items(),
        "order_category_id tinyint, order_category_name string",
    )


def fact_orders(orders: DataFrame) -> DataFrame:
    """Build the order fact table: one row per order, including orders without lines."""
    return orders.select(
        "order_id",
        "user_id",
        "time_slot_id",
        "order_category_id",
        "order_number",
        ORDER_GAP_COLUMN,
    )


def fact_order_items(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Build the line fact table: one row per line with a matching order.

    Lines inherit the order's foreign keys, so every dimension is one join away.
    """
    return order_items(lines, orders).select(
        "order_id",
        "user_id",
        "time_slot_id",
        "product_id",
        "add_to_cart_order",
        "reordered",
    )


def fact_order_items_v1(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Build the v1 line fact table, with order attributes denormalized onto every line."""
    order_cols = ("time_slot_id", "eval_set", "order_number", ORDER_GAP_COLUMN)
    return order_items(lines, orders).select(
        "order_id",
        "user_id",
        "product_id",
        *order_cols,
        "add_to_cart_order",
        "reordered"
    )


def order_items(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Join each line to its order. Duplicate lines are kept, and lines without a matching order are dropped."""
    return join_lookup(lines, orders, "order_id")


def with_categories(df: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Left join :func:`dim_products` on ``product_id``. Null and unmatched products get 'Unknown' categories."""
    return df.join(catalogue, "product_id", "left").fillna(
        labels.UNKNOWN_LABEL, ["department", "aisle"]
    )
