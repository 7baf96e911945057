"""Maintain tables incrementally, batch by batch, instead of rebuilding them.

A *step* reads the store's pre-batch state and writes its changes into the batch. It looks up only the stored rows that
the batch affects. :func:`apply_once` commits all changes atomically with the batch name, so a job can resume after
stopping at any point, and replaying a batch is a no-op.
"""

import uuid
from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    every,
    explode,
    greatest,
    lit,
    size,
    sort_array,
    when,
    xxhash64,
)

from basketry import schemas
from basketry.operators import cleansing
from basketry.operators.baskets import PAIR_THRESHOLD, to_pair_table, basket_members
from basketry.operators.cooccurrence import (
    MAX_GROUP_WIDTH,
    count_candidate_pairs,
    explode_array_pairs,
    list_recurring_pairs,
)
from basketry.operators.skew import repartition_by_key
from basketry.operators.versions import (
    is_loaded_between,
    merge_latest_records,
    merge_products,
    with_load_span,
    with_order_keys,
)
from basketry.plans.silver import quarantine_table_name
from basketry.schemas import LOADED_AT
from basketry.sources.scratch import materialize, materialize_partitions, scratch_scope
from basketry.sources.store import MAX_SEGMENTS, Batch, Store

Step = Callable[..., None]

CONSUMED_ROWS_TABLE = "consumed_rows"

_PAIR_COUNTS_SCHEMA = "a bigint, b bigint, shared bigint"


def apply_once(store: Store, batch_name: str, step: Step, *inputs: DataFrame) -> None:
    """Run ``step(store, batch, *inputs)`` and publish its writes, unless a batch of this name is already published."""
    if not store.has_batch(batch_name):
        with scratch_scope(store.spark), store.batch(batch_name) as batch:
            step(store, batch, *inputs)


def process_new_rows(
    store: Store, step: Step, *inputs: DataFrame, batches: int = 3
) -> Store:
    """Apply ``step`` to the unprocessed rows of append-only tables, split into up to ``batches`` load time intervals.

    The store records the load time and a hash of every consumed row, so each row is processed exactly once, even if it
    is late or backdated. Loads are compared by row count; hashes are read only for a known load that has grown.
    The unprocessed rows are read in a single pass, regardless of the number of batches.
    """

    def process_batch(store: Store, batch: Batch, *batch_inputs: DataFrame) -> None:
        step(store, batch, *batch_inputs)
        batch.append(CONSUMED_ROWS_TABLE, _hash_input_rows(batch_inputs))

    with scratch_scope(store.spark):
        input_hashes = _hash_input_rows(inputs)
        consumed_hashes = store.read(CONSUMED_ROWS_TABLE, input_hashes.schema)
        all_hashes = input_hashes.withColumn("is_old", lit(False)).union(
            consumed_hashes.withColumn("is_old", lit(True))
        )
        load_counts = all_hashes.groupBy("input", LOADED_AT).agg(
            count("*").alias("both"), count_if("is_old").alias("old")
        )
        pending_loads = materialize(load_counts.filter(col("both") > 2 * col("old")))
        min_ts, max_ts, has_grown_loads = pending_loads.agg(
            F.min(LOADED_AT), F.max(LOADED_AT), F.max("old") > 0
        ).first()
        if min_ts is None:
            if not store.tables():
                apply_once(
                    store, "empty tables", process_batch, *map(materialize, inputs)
                )
            return store

        def get_unprocessed_rows(input_index: int, df: DataFrame) -> DataFrame:
            input_loads = pending_loads.filter(col("input") == input_index)
            new_df, grown_df = (
                df.join(input_loads.filter(condition), LOADED_AT, "left_semi")
                for condition in ("old = 0", "old > 0")
            )
            if has_grown_loads:
                hashed_df = grown_df.distinct().withColumns(
                    {"input": lit(input_index), "row_hash": xxhash64(*df.columns)}
                )
                new_df = new_df.union(
                    grown_df.exceptAll(
                        consumed_hashes.join(hashed_df, consumed_hashes.columns).select(
                            grown_df.columns
                        )
                    )
                )
            return new_df.select(df.columns)

        interval = (max_ts - min_ts) // batches + timedelta.resolution
        interval_starts = (
            min_ts + i * interval for i in range((max_ts - min_ts) // interval + 1)
        )
        batch_filters = [
            is_loaded_between(start, start + interval - timedelta.resolution)
            for start in interval_starts
        ]
        batch_index = coalesce(
            *(when(condition, i) for i, condition in enumerate(batch_filters))
        )
        pending_dfs = (
            get_unprocessed_rows(i, df.filter(is_loaded_between(min_ts, max_ts)))
            for i, df in enumerate(inputs)
        )
        for batch_inputs in zip(
            *(
                materialize_partitions(df, batch_index, len(batch_filters))
                for df in pending_dfs
            ),
            strict=True
        ):
            apply_once(store, uuid.uuid4().hex, process_batch, *batch_inputs)
    return store


def upsert_order_headers(
    store: Store, batch: Batch, table: str, headers: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Upsert headers into a table with one row per order. Return the affected orders before and after the upsert."""
    updates = with_load_span(headers)
    before = materialize(
        store.read(table, updates.schema, matching=headers.select("order_id"))
    )
    return before, batch.upsert(
        table, merge_latest_records(before.union(updates), "order_id"), ["order_id"]
    )


def upsert_orders(store: Store, batch: Batch, headers: DataFrame) -> None:
    """Step: upsert the latest header of each order into ``orders``. An older header never overwrites a newer one."""
    upsert_order_headers(store, batch, "orders", headers)


def upsert_products(store: Store, batch: Batch, exports: DataFrame) -> None:
    """Step: merge raw exports into ``products``. ``product_changes`` and the quarantine reflect only the latest merge."""
    batch.replace(
        quarantine_table_name("products"),
        cleansing.get_rejected_rows(exports, schemas.PRODUCTS, required="product_id"),
    )
    cleaned_df = cleansing.clean(exports, schemas.PRODUCTS)
    existing_df = store.read("products", cleaned_df.drop(LOADED_AT).schema)
    merged_df = batch.replace(
        "product_changes", merge_products(existing_df, cleaned_df)
    )
    batch.upsert(
        "products",
        merged_df.filter(col("change_type") != "unchanged").drop("change_type"),
        ["product_id"],
    )


def update_order_items(
    store: Store, batch: Batch, headers: DataFrame, lines: DataFrame
) -> None:
    """Step: update ``fact_order_items``.

    Lines are buffered in ``pending_lines`` until their header arrives, and are restated when the header is corrected.
    """
    header_columns = ["order_id", "user_id", "time_slot_id"]
    before, after = upsert_order_headers(
        store,
        batch,
        "orders",
        with_order_keys(headers).select(*header_columns, LOADED_AT),
    )
    corrected_ids = materialize(
        before.drop("last_loaded_at")
        .subtract(after.drop("last_loaded_at"))
        .select("order_id")
    )

    lines = lines.select(*schemas.data_columns(schemas.ORDER_LINES), LOADED_AT)
    lookup_ids = (
        lines.select("order_id").distinct().join(after, "order_id", "left_anti")
    )
    orders = after.union(
        materialize(store.read("orders", after.schema, matching=lookup_ids))
    )

    def to_fact_rows(df: DataFrame) -> DataFrame:
        available_at = greatest(LOADED_AT, "first_loaded_at").alias("available_at")
        return df.join(orders, "order_id").select(
            *header_columns, *lines.drop("order_id").columns, available_at
        )

    resolved_lines = materialize(
        store.read("pending_lines", lines.schema, matching=after.select("order_id"))
    )
    restated_lines = store.read(
        "fact_order_items", to_fact_rows(lines).schema, matching=corrected_ids
    ).select(*lines.columns)
    batch.upsert(
        "fact_order_items",
        to_fact_rows(lines.union(resolved_lines).union(restated_lines)),
        ["order_id"],
        replacing=corrected_ids,
    )
    batch.upsert(
        "pending_lines",
        lines.join(orders, "order_id", "left_anti"),
        ["order_id"],
        replacing=resolved_lines,
    )


def update_pair_counts(
    store: Store, batch: Batch, lines: DataFrame, width: int = MAX_GROUP_WIDTH
) -> None:
    """Step: update the counts used by :func:`read_market_basket`. Only baskets that gain a product are processed.

    ``pair_counts`` covers baskets of up to ``width`` products. No threshold is applied, since a later batch may push any
    pair above it. Each batch appends signed deltas. When a basket exceeds ``width``, its pairs are retracted and it
    moves to ``wide_members``.
    """
    incoming_members = basket_members(lines)
    existing_members = store.read(
        "basket_members",
        incoming_members.schema,
        matching=incoming_members.select("group"),
    )
    changed_baskets = materialize(
        _find_changed_baskets(existing_members, incoming_members, width)
    )
    batch.append(
        "basket_members",
        changed_baskets.select("group", explode("new").alias("item")),
        ["group"],
    )

    # Retract the pairs of each basket's old products and, unless it is now wide, add the pairs of all its products.
    all_items = concat("old", "new")
    items = when(col("shared") < 0, col("old")).when(~col("is_wide"), all_items)
    signed_baskets = changed_baskets.withColumn("shared", explode(lit([-1, 1])))
    basket_versions = signed_baskets.select(
        "group", "shared", sort_array(items).alias("items")
    ).filter(size("items") > 1)
    pairs = explode_array_pairs(
        repartition_by_key(basket_versions, "group"), "items", "shared"
    )

    counts = store.read("pair_counts", _PAIR_COUNTS_SCHEMA)
    deltas = _sum_pair_deltas(pairs)
    base_size, *delta_sizes = (
        store.sizes("pair_counts") if "pair_counts" in store.tables() else [0]
    )
    # Compact only when the deltas outgrow the base segment, so compaction cost stays proportional to the deltas.
    if sum(delta_sizes) > base_size:
        counts = batch.replace(
            "pair_counts", _sum_pair_deltas(counts.unionByName(pairs))
        )
    else:
        deltas = batch.append("pair_counts", deltas)
        counts = counts.union(deltas)
    new_wide_members = changed_baskets.filter("is_wide").select(
        "group", explode(all_items).alias("item")
    )
    _update_wide_counts(store, batch, new_wide_members, deltas, counts)


def read_market_basket(store: Store) -> DataFrame:
    """Return the market basket fact from the counts stored by :func:`update_pair_counts`. It matches a full rebuild."""
    counts = store.read("pair_counts")
    # Pairs are unique within a segment, unless the store has had enough batches to merge segments automatically.
    is_aggregated = (
        len(store.folders("pair_counts")) == 1 and len(store.batches()) <= MAX_SEGMENTS
    )
    if not is_aggregated or "wide_counts" in store.tables():
        counts = _sum_pair_deltas(
            counts.union(store.read("wide_counts", _PAIR_COUNTS_SCHEMA))
        )
    return to_pair_table(counts.filter(col("shared") > PAIR_THRESHOLD))


def _find_changed_baskets(
    existing_members: DataFrame, incoming_members: DataFrame, width: int
) -> DataFrame:
    """Return ``group, is_wide, old, new`` for baskets that gain a product, with arrays of their old and new products.

    No array is longer than ``width``. A wide basket has one row per new product, and lists its old products only in the
    batch that makes it wide. Members are deduplicated first, so the window sees one row per product regardless of how
    many lines an order has.
    """
    members = (
        existing_members.withColumn("is_new", lit(False))
        .union(incoming_members.withColumn("is_new", lit(True)))
        .groupBy("group", "item")
        .agg(every("is_new").alias("is_new"))
    )
    basket_window = Window.partitionBy("group")
    item = col("item")
    is_new = col("is_new")
    width_flags = {
        "is_wide": count("*").over(basket_window) > width,
        "was_wide": count_if(~is_new).over(basket_window) > width,
    }
    return (
        repartition_by_key(members, "group")
        .withColumns(width_flags)
        .filter(is_new | ~col("was_wide"))
        .groupBy("group", "is_wide", when(col("is_wide") & is_new, item))
        .agg(
            collect_list(when(~is_new, item)).alias("old"),
            collect_list(when(is_new, item)).alias("new"),
        )
        .filter(col("is_wide") | (size("new") > 0))
        .select("group", "is_wide", "old", "new")
    )


def _update_wide_counts(
    store: Store,
    batch: Batch,
    new_members: DataFrame,
    deltas: DataFrame,
    counts: DataFrame,
) -> None:
    """Update ``wide_counts``, the number of wide baskets containing each pair that could exceed the threshold.

    The candidates are pairs from narrow baskets and pairs of products that recur in wide baskets. A pair is recounted
    only if this batch changed its count or added one of its products to a wide basket.
    """
    wide_members, candidate_dfs = store.read("wide_members", new_members.schema), [
        deltas
    ]
    if not new_members.isEmpty():
        new_members = batch.append("wide_members", new_members)
        wide_members = wide_members.union(new_members)
        items = new_members.select("item").distinct()
        candidate_dfs += [
            *(counts.join(items.toDF(side), side) for side in "ab"),
            list_recurring_pairs(wide_members, items, PAIR_THRESHOLD),
        ]
    if "wide_members" in batch.tables:
        pairs = reduce(
            DataFrame.union, (df.select("a", "b") for df in candidate_dfs)
        ).distinct()
        batch.upsert(
            "wide_counts", count_candidate_pairs(pairs, wide_members), ["a", "b"]
        )


def _sum_pair_deltas(deltas: DataFrame) -> DataFrame:
    return (
        deltas.groupBy("a", "b")
        .agg(F.sum("shared").alias("shared"))
        .filter(col("shared") != 0)
    )


def _hash_input_rows(inputs: Sequence[DataFrame]) -> DataFrame:
    hashed_dfs = (
        df.select(lit(i), LOADED_AT, xxhash64(*df.columns))
        for i, df in enumerate(inputs)
    )
    return reduce(DataFrame.union, hashed_dfs).toDF("input", LOADED_AT, "row_hash")
