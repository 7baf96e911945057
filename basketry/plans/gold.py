"""Rebuild the star schema and the product pair table. Nothing is published unless every key check passes."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame

from basketry.dataset import Dataset
from basketry.operators import baskets, star
from basketry.operators.quality import (
    MAX_REPORTED_KEYS,
    KeyViolationError,
    require_unique_key,
)
from basketry.session import map_concurrently
from basketry.sources.scratch import materialize, scratch_scope
from basketry.sources.store import Batch, Store, cluster_by_key

PAIR_TABLE = "fact_market_basket"

PRIMARY_KEYS = {
    "dim_products": ["product_id"],
    "dim_time_slot": ["time_slot_id"],
    "dim_users": ["user_id"],
    "dim_order_category": ["order_category_id"],
    "fact_orders": ["order_id"],
}


def refresh_gold(dataset: Dataset, gold: Store, with_pairs: bool = False) -> None:
    """Replace the four dimension tables and two fact tables, plus the pair table if ``with_pairs`` is set."""
    with scratch_scope(gold.spark), gold.batch() as batch:

        def write_order_tables() -> None:
            orders = materialize(dataset.orders.drop("eval_set"))
            tables = {
                "fact_order_items": star.fact_order_items(dataset.lines, orders),
                "fact_orders": star.fact_orders(orders),
                "dim_users": star.dim_users(orders),
                "dim_time_slot": star.dim_time_slot(orders),
            }
            with naming_slot_offenders(orders):
                _write_and_validate(tables, gold, batch)

        def write_lookup_tables() -> None:
            tables = {
                "dim_products": dataset.catalogue,
                "dim_order_category": star.dim_order_category(gold.spark),
            }
            _write_and_validate(tables, gold, batch)

        def write_pair_table() -> None:
            batch.replace(PAIR_TABLE, _build_pair_table(dataset.lines))

        map_concurrently(
            gold.spark,
            lambda task: task(),
            [write_order_tables, write_lookup_tables, *[write_pair_table] * with_pairs],
        )


def refresh_gold_v1(dataset: Dataset, gold: Store) -> None:
    """Replace the v1 star schema: three dimension tables and one wide fact table of order lines."""
    with scratch_scope(gold.spark):
        orders = materialize(dataset.orders)
        tables = {
            "fact_order_items": star.fact_order_items_v1(dataset.lines, orders),
            "dim_users": star.dim_users_v1(orders),
            "dim_time_slot": star.dim_time_slot_v1(orders),
            "dim_products": star.dim_products_v1(
                dataset.products, dataset.departments, dataset.aisles
            ),
        }
        with naming_slot_offenders(orders):
            publish_tables(tables, gold)


def refresh_pairs(lines: DataFrame, gold: Store) -> None:
    """Replace only the pair table."""
    with scratch_scope(gold.spark):
        publish_tables({PAIR_TABLE: _build_pair_table(lines)}, gold)


def publish_tables(tables: Mapping[str, DataFrame], store: Store) -> None:
    """Write the tables, validate any primary keys against the written files, and replace the tables atomically."""
    with store.batch() as batch:
        _write_and_validate(tables, store, batch)


@contextmanager
def naming_slot_offenders(orders: DataFrame) -> Iterator[None]:
    """Extend a key violation error with the orders whose out-of-range hour causes a ``time_slot_id`` collision."""
    try:
        yield
    except KeyViolationError as error:
        duplicate_slots = (
            star.dim_time_slot(orders)
            .groupBy("time_slot_id")
            .count()
            .filter("count > 1")
        )
        invalid_orders = orders.filter(
            ~orders["order_hour_of_day"].between(0, 23)
        ).join(duplicate_slots, "time_slot_id", "left_semi")
        if not (
            order_ids := [
                row.order_id
                for row in invalid_orders.orderBy("order_id").take(MAX_REPORTED_KEYS)
            ]
        ):
            raise
        raise KeyViolationError(
            f"{error}; correct the hour of {invalid_orders.count()} orders, starting with {order_ids}"
        ) from error


def flatten_v1(gold: Store) -> DataFrame:
    """Denormalize the stored v1 star schema into one table. Left joins keep lines that have no matching dimension row."""
    fact_df = gold.read("fact_order_items")
    joined_df = (
        fact_df.join(gold.read("dim_users"), "user_id", "left")
        .join(gold.read("dim_products"), "product_id", "left")
        .join(gold.read("dim_time_slot"), "time_slot_id", "left")
    )
    product_columns = ("product_name", "department", "aisle")
    user_columns = ("total_lifetime_orders", "max_order_sequence")
    return joined_df.select(
        *fact_df.columns,
        *product_columns,
        *user_columns,
        "day_type",
        "time_of_day_name",
    )


def _write_and_validate(
    tables: Mapping[str, DataFrame], store: Store, batch: Batch
) -> None:
    def write_table(table: str) -> None:
        written_df = batch.replace(table, tables[table])
        if table in PRIMARY_KEYS:
            require_unique_key(table, written_df, PRIMARY_KEYS[table])

    map_concurrently(store.spark, write_table, tables)


def _build_pair_table(lines: DataFrame) -> DataFrame:
    return cluster_by_key(
        materialize(baskets.fact_market_basket(lines)), *baskets.PAIR_KEY
    )
