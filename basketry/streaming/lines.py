"""Streaming jobs for order lines. Each starts a query that maintains tables in ``store``; see ``start_stream``."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, trunc
from pyspark.sql.streaming import StreamingQuery

from basketry.functions.labels import UNKNOWN_LABEL
from basketry.functions.measures import line_count_aggs
from basketry.operators import cleansing
from basketry.operators.skew import join_salted
from basketry.operators.time_joins import join_latest_within
from basketry.operators.versions import with_order_keys
from basketry.plans.silver import quarantine_table_name
from basketry.schemas import LOADED_AT, ORDER_LINES
from basketry.sources.scratch import materialize
from basketry.sources.store import Batch, Store
from basketry.streaming.runner import start_stream

MAX_HEADER_DELAY = timedelta(hours=72)


def stream_silver_lines(
    prior_df: DataFrame,
    train_df: DataFrame,
    store: Store,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Clean and cast the order lines of both bronze tables into ``order_products``, and quarantine invalid rows."""

    def process_batch(_: Store, batch: Batch, raw_df: DataFrame) -> None:
        batch.append(
            "order_products", cleansing.clean(raw_df, ORDER_LINES, text_lengths={})
        )
        batch.append(
            quarantine_table_name("order_products"),
            cleansing.get_rejected_rows(raw_df, ORDER_LINES),
        )

    return start_stream(
        prior_df.unionByName(train_df), store, process_batch, trigger_interval
    )


def stream_first_deliveries(
    lines_df: DataFrame, store: Store, trigger_interval: str | None = None
) -> StreamingQuery:
    """Deduplicate into ``first_deliveries``, keeping the earliest-loaded line per order and product, even if late.

    Nearly every key is unique and none may expire, so a state store would duplicate the whole table, by default on the
    executors' heaps. Instead, each micro-batch looks up its keys in the stored table.
    """
    key_cols = ["order_id", "product_id"]
    value_cols = ["add_to_cart_order", "reordered"]
    deliveries_df = lines_df.dropna(subset=key_cols).select(
        *key_cols, *value_cols, col(LOADED_AT).alias("first_loaded_at")
    )
    nulls_last = (
        column
        for name in value_cols
        for column in (col(name).isNull().alias(f"no_{name}"), col(name))
    )
    sort_key = struct("first_loaded_at", *nulls_last)

    def process_batch(store: Store, batch: Batch, batch_df: DataFrame) -> None:
        existing_df = store.read(
            "first_deliveries", batch_df.schema, matching=batch_df.select(*key_cols)
        )
        earliest_df = (
            batch_df.unionByName(existing_df)
            .groupBy(*key_cols)
            .agg(F.min(sort_key).alias("first"))
        )
        batch.upsert(
            "first_deliveries",
            earliest_df.select(*key_cols, "first.*").select(*batch_df.columns),
            key_cols,
        )

    return start_stream(deliveries_df, store, process_batch, trigger_interval)


def stream_order_items(
    lines_df: DataFrame,
    headers_df: DataFrame,
    store: Store,
    max_delay: timedelta = MAX_HEADER_DELAY,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``order_items``: each line left-joined to the latest header loaded within ``max_delay`` of it.

    Lines are written immediately, even if unmatched, and updated when a header for their order arrives. Spark's
    built-in stream-stream join would instead drop data behind the watermark and withhold the last unmatched lines.
    """
    line_struct = struct(
        "order_id",
        "product_id",
        "add_to_cart_order",
        col(LOADED_AT).alias("line_loaded_at"),
    )
    header_struct = struct(
        "order_id", col(LOADED_AT).alias("header_loaded_at"), "user_id", "time_slot_id"
    )
    combined_df = lines_df.select(line_struct.alias("line")).unionByName(
        with_order_keys(headers_df).select(header_struct.alias("header")),
        allowMissingColumns=True,
    )

    def process_batch(store: Store, batch: Batch, batch_df: DataFrame) -> None:
        new_lines_df = batch_df.filter(col("line").isNotNull()).select("line.*")
        incoming_headers_df = batch_df.filter(col("header").isNotNull()).select(
            "header.*"
        )
        new_headers_df = batch.append(
            "headers", incoming_headers_df.distinct(), ["order_id"]
        )
        updated_ids_df = new_headers_df.select("order_id")
        affected_ids_df = batch_df.select(
            coalesce("line.order_id", "header.order_id").alias("order_id")
        )
        known_headers_df = store.read(
            "headers", new_headers_df.schema, matching=affected_ids_df
        ).union(new_headers_df)

        def join_headers(df: DataFrame) -> DataFrame:
            joined_df = join_latest_within(
                df,
                known_headers_df,
                "order_id",
                "line_loaded_at",
                "header_loaded_at",
                max_delay,
            )
            is_matched = col("header_loaded_at").isNotNull().alias("matched")
            return joined_df.select(
                *df.columns, is_matched, *new_headers_df.columns[1:]
            )

        existing_lines_df = store.read(
            "order_items", new_lines_df.schema, matching=updated_ids_df
        ).select(*new_lines_df.columns)
        batch.upsert(
            "order_items",
            join_headers(new_lines_df.union(existing_lines_df)),
            ["order_id"],
            replacing=updated_ids_df,
        )

    return start_stream(combined_df, store, process_batch, trigger_interval)


def stream_department_weeks(
    lines_df: DataFrame,
    catalogue_df: DataFrame,
    store: Store,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``department_weeks``: line and reorder counts per department and load week, starting on Monday.

    The state has one row per week and department, so no watermark is needed and late lines count in the correct week.
    """
    # Stateful streams run without adaptive query execution, so salt the join to handle skew from best sellers.
    enriched_df = join_salted(
        lines_df,
        materialize(catalogue_df.select("product_id", "department")),
        "product_id",
        "left",
    )
    week_start = trunc(col(LOADED_AT).cast("date"), "week").alias("week_start")
    totals_df = (
        enriched_df.fillna(UNKNOWN_LABEL, ["department"])
        .groupBy(week_start, "department")
        .agg(*line_count_aggs())
    )

    def process_batch(_: Store, batch: Batch, updates_df: DataFrame) -> None:
        batch.upsert("department_weeks", updates_df, ["week_start", "department"])

    return start_stream(
        totals_df, store, process_batch, trigger_interval, output_mode="update"
    )
