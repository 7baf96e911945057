"""Current snapshots and change histories derived from append-only tables."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from basketry.functions.labels import order_category_id, time_slot_id, user_segment
from basketry.operators.ordering import with_window_columns
from basketry.operators.skew import repartition_by_key
from basketry.schemas import LOADED_AT
from basketry.sources.scratch import materialize

PRODUCT_ATTRIBUTE_COLUMNS = ("product_name", "aisle_id", "department_id")


def get_current_orders(headers: DataFrame) -> DataFrame:
    """Return the most recently loaded header for each order, with ``order_category_id`` and ``time_slot_id`` added.

    Headers with the same order and load time must be identical. Each column can then be aggregated independently, so
    column pruning lets a report read and shuffle only the columns it uses.
    """
    partitioned = repartition_by_key(with_order_keys(headers), "order_id")
    value_cols = partitioned.drop("order_id", LOADED_AT).columns
    return partitioned.groupBy("order_id").agg(
        *(max_by(name, LOADED_AT).alias(name) for name in value_cols)
    )


def with_order_keys(headers: DataFrame) -> DataFrame:
    """Add the foreign keys to the order category and time slot dimensions."""
    return headers.withColumns(
        {
            "order_category_id": order_category_id(col("eval_set")),
            "time_slot_id": time_slot_id(col("order_dow"), col("order_hour_of_day")),
        }
    )


def get_latest_records(df: DataFrame, key: str) -> DataFrame:
    """Return the most recently loaded record for each non-null key.

    Ties are broken by the greatest values, compared column by column with nulls lowest.
    """
    value_cols = [name for name in df.columns if name not in (key, LOADED_AT)]
    latest = (
        df.filter(col(key).isNotNull())
        .groupBy(key)
        .agg(F.max(struct(LOADED_AT, *value_cols)).alias("latest"))
    )
    return latest.select(key, "latest.*").select(*df.columns)


def is_loaded_between(start: datetime, end: datetime) -> Column:
    """Return a predicate for load times in this inclusive range. Parquet statistics let scans skip other loads."""
    return col(LOADED_AT).between(
        *(lit(bound.isoformat()).cast("timestamp_ntz") for bound in (start, end))
    )


def with_load_span(df: DataFrame) -> DataFrame:
    """Replace the load time with ``first_loaded_at`` and ``last_loaded_at``, for :func:`merge_latest_records`."""
    return df.withColumns(
        {"first_loaded_at": col(LOADED_AT), "last_loaded_at": col(LOADED_AT)}
    ).drop(LOADED_AT)


def merge_latest_records(df: DataFrame, key: str) -> DataFrame:
    """Return the most recently loaded values and the first and last load times for each non-null key.

    Ties are broken as in :func:`get_latest_records`. The merge is idempotent and order-independent, and its result can
    be merged incrementally with new rows.
    """
    value_cols = df.drop(key, "first_loaded_at", "last_loaded_at").columns
    merged = df.groupBy(key).agg(
        F.min("first_loaded_at").alias("first_loaded_at"),
        F.max(struct("last_loaded_at", *value_cols)).alias("latest"),
    )
    return (
        merged.filter(col(key).isNotNull())
        .select(key, "first_loaded_at", "latest.*")
        .select(*df.columns)
    )


def merge_products(products: DataFrame, exports: DataFrame) -> DataFrame:
    """Upsert the latest export of each product into the catalogue and add a ``change_type``. Nothing is deleted."""
    existing = products.select(
        "product_id", struct(*PRODUCT_ATTRIBUTE_COLUMNS).alias("before")
    )
    updates = get_latest_records(exports, "product_id").select(
        "product_id", struct(*PRODUCT_ATTRIBUTE_COLUMNS).alias("after")
    )
    change_type = (
        when(col("before").isNull(), "inserted")
        .when(col("after") != col("before"), "updated")
        .otherwise("unchanged")
    )
    merged = existing.join(updates, "product_id", "full").withColumn(
        "now", coalesce("after", "before")
    )
    return merged.select("product_id", "now.*", change_type.alias("change_type"))


def product_history(exports: DataFrame) -> DataFrame:
    """Build a Type 2 slowly changing dimension with a version per change to a product's name, aisle or department."""
    snapshots = (
        exports.filter(col("product_id").isNotNull())
        .groupBy("product_id", col(LOADED_AT).alias("valid_from"))
        .agg(F.max(struct(*PRODUCT_ATTRIBUTE_COLUMNS)).alias("values"))
    )
    with_previous = with_window_columns(
        snapshots, ["product_id"], ["valid_from"], neighbours=["values"]
    )
    changes = materialize(
        with_previous.filter(~col("values").eqNullSafe(col("previous_values"))).select(
            *snapshots.columns
        )
    )
    return with_window_columns(
        changes, ["product_id"], ["valid_from"], neighbours=["valid_from"]
    ).select(
        "product_id",
        col("position").cast("int").alias("version_no"),
        "values.*",
        "valid_from",
        col("next_valid_from").alias("valid_to"),
        col("next_valid_from").isNull().alias("is_current"),
    )


def segment_history(headers: DataFrame) -> DataFrame:
    """Build a Type 2 slowly changing dimension with a version per continuous period in a customer's frequency segment.

    Each header increments the order count of its customer and decrements that of the order's previous customer. A
    correction can therefore downgrade a segment, or leave a customer with no orders and a gap in their history.
    """
    grouped_headers = headers.dropna(subset="order_id").groupBy(
        "order_id", col(LOADED_AT).alias("valid_from")
    )
    order_owners = materialize(grouped_headers.agg(F.max("user_id").alias("user")))
    delta_by_column = {"user": 1, "previous_user": -1}
    delta_structs = (
        struct(col(user_col).alias("user_id"), lit(delta).alias("gain"))
        for user_col, delta in delta_by_column.items()
    )
    order_deltas = materialize(
        with_window_columns(
            order_owners, ["order_id"], ["valid_from"], neighbours=["user"]
        )
        .select("valid_from", inline(array(*delta_structs)))
        .dropna()
        .groupBy("user_id", "valid_from")
        .agg(F.sum("gain").alias("gain"))
        .filter(col("gain") != 0)
    )
    order_count = col("running_gain")
    current_segment, previous_segment = (
        when(count > 0, user_segment(count))
        for count in (order_count, order_count - col("gain"))
    )
    changes = materialize(
        with_window_columns(order_deltas, ["user_id"], ["valid_from"], running=["gain"])
        .filter(~current_segment.eqNullSafe(previous_segment))
        .select(
            "user_id",
            "valid_from",
            current_segment,
            order_count,
            (order_count > 0).cast("int"),
        )
        .toDF("user_id", "valid_from", "user_segment", "orders_at_start", "versions")
    )
    periods = with_window_columns(
        changes,
        ["user_id"],
        ["valid_from"],
        running=["versions"],
        neighbours=["valid_from"],
    )
    return periods.dropna(subset="user_segment").select(
        "user_id",
        col("running_versions").cast("int").alias("version_no"),
        "user_segment",
        "orders_at_start",
        "valid_from",
        col("next_valid_from").alias("valid_to"),
    )
