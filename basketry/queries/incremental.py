"""Incrementally maintained tables. A new store is backfilled from the full history."""

from pyspark.sql import DataFrame, SparkSession

from basketry import schemas
from basketry.dataset import open_dataset, open_text_tables
from basketry.operators import cleansing, versions
from basketry.plans import incremental, silver
from basketry.plans.gold import publish_tables
from basketry.queries import open_store, publish_and_read


def silver_incremental(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load unconsumed deliveries into silver, including backdated ones, and return row counts per load."""
    store = open_store(spark, store_dir)
    silver.update_silver(open_text_tables(spark, data_dir), store)
    return silver.summarise_loads(store)


def orders_upsert(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Incrementally upsert order headers, keeping one current row per order."""
    headers = open_dataset(spark, data_dir).headers
    return incremental.process_new_rows(
        open_store(spark, store_dir), incremental.upsert_orders, headers
    ).read("orders")


def products_upsert(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert newer product exports into a stored copy of the catalogue and return the rows with their change type."""
    store = open_store(spark, store_dir)
    if "products" not in store.tables():
        publish_tables(
            {
                "products": open_dataset(spark, data_dir).products.drop(
                    schemas.LOADED_AT
                )
            },
            store,
        )
    with store.batch() as batch:
        incremental.upsert_products(
            store, batch, open_text_tables(spark, data_dir)["products"]
        )
    return store.read("products").join(
        store.read("product_changes").select("product_id", "change_type"), "product_id"
    )


def product_history(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each product's name and placement, derived from successive exports."""
    exports = cleansing.clean(
        open_text_tables(spark, data_dir)["products"], schemas.PRODUCTS
    )
    return publish_and_read(
        "product_history", versions.product_history(exports), store_dir
    )


def segment_history(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each customer's frequency segment, which the customer dimension overwrites."""
    return publish_and_read(
        "segment_history",
        versions.segment_history(open_dataset(spark, data_dir).headers),
        store_dir,
    )


def order_items_incremental(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Incrementally build the line fact table, buffering lines until their header arrives and applying corrections."""
    data = open_dataset(spark, data_dir)
    store = open_store(spark, store_dir)
    incremental.process_new_rows(
        store, incremental.update_order_items, data.headers, data.lines
    )
    return store.read("fact_order_items").drop(schemas.LOADED_AT)


def market_basket_incremental(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Incrementally build the product pair table without recounting unchanged orders."""
    lines = open_dataset(spark, data_dir).lines
    store = incremental.process_new_rows(
        open_store(spark, store_dir), incremental.update_pair_counts, lines
    )
    return incremental.read_market_basket(store)
