"""Streaming jobs for order headers. Both store each order's current version, so that a correction can retract it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, struct
from pyspark.sql.streaming import StreamingQuery

from basketry.functions.labels import user_segment
from basketry.operators.star import ORDER_GAP_COLUMN
from basketry.operators.versions import with_order_keys
from basketry.plans.incremental import upsert_order_headers
from basketry.schemas import LOADED_AT
from basketry.sources.scratch import materialize
from basketry.sources.store import Batch, Store
from basketry.streaming.runner import start_stream


def stream_order_trend(
    headers: DataFrame, store: Store, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain ``slot_counts``: the order count per time slot. A corrected header moves its order to the new slot."""
    order_slots_df = with_order_keys(headers).select(
        "order_id", "time_slot_id", LOADED_AT
    )
    return start_stream(order_slots_df, store, _update_slot_counts, trigger_interval)


def stream_user_profiles(
    headers: DataFrame, store: Store, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain ``user_profiles``: order count, segment and order frequency. Only affected customers are rewritten."""
    orders_df = headers.select(
        "order_id", "user_id", "order_number", ORDER_GAP_COLUMN, LOADED_AT
    )
    return start_stream(orders_df, store, _update_profiles, trigger_interval)


def _update_slot_counts(store: Store, batch: Batch, headers: DataFrame) -> None:
    before_df, after_df = upsert_order_headers(store, batch, "orders", headers)
    deltas_df = before_df.select("time_slot_id", lit(-1)).union(
        after_df.select("time_slot_id", lit(1))
    )
    counts_df = (
        store.read("slot_counts", "time_slot_id smallint, order_count bigint")
        .union(deltas_df)
        .groupBy("time_slot_id")
        .agg(F.sum("order_count").alias("order_count"))
    )
    batch.replace("slot_counts", counts_df.filter(col("order_count") > 0))


def _update_profiles(store: Store, batch: Batch, headers: DataFrame) -> None:
    before_df, after_df = upsert_order_headers(store, batch, "orders", headers)
    affected_users_df = materialize(
        before_df.union(after_df).select("user_id").dropna().distinct()
    )
    # A second copy of the orders, clustered by customer, lets each batch read only the affected customers' orders.
    upserted_df = batch.upsert(
        "user_orders",
        after_df.dropna(subset="user_id"),
        ["user_id", "order_id"],
        replacing=before_df,
    )
    unchanged_df = store.read(
        "user_orders", after_df.schema, matching=affected_users_df
    ).join(after_df, "order_id", "left_anti")
    profiles_df = (
        unchanged_df.union(upserted_df)
        .groupBy("user_id")
        .agg(
            count("*").alias("total_lifetime_orders"),
            user_segment(count("*")).alias("user_segment"),
            avg(ORDER_GAP_COLUMN).alias("avg_days_between_orders"),
            F.max(struct("order_number", "order_id")).order_id.alias("latest_order_id"),
            F.max("last_loaded_at").alias("last_loaded_at"),
        )
    )
    batch.upsert("user_profiles", profiles_df, ["user_id"], replacing=affected_users_df)
