"""Jobs that build the silver and gold layers, per table or in full."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if

from basketry.dataset import open_dataset, open_text_tables
from basketry.operators import star
from basketry.operators.quality import any_null, union_with_label
from basketry.plans import gold, silver
from basketry.queries import open_store, publish_and_read
from basketry.schemas import LOADED_AT
from basketry.sources.store import Store, cluster_by_key


def silver_refresh(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rebuild all five silver tables and reconcile bronze row counts against written and rejected rows."""
    bronze = open_text_tables(spark, data_dir)
    store = open_store(spark, store_dir)
    silver.refresh_silver(bronze, store)
    return silver.reconcile_row_counts(bronze, store)


def clean_aisles_departments(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build both silver lookup tables and return their union. Rows with an invalid id are quarantined."""
    tables = ("aisles", "departments")
    store = _refresh_silver_tables(spark, data_dir, store_dir, *tables)
    return union_with_label(
        {
            table: store.read(table).toDF("lookup_id", "lookup_name", LOADED_AT)
            for table in tables
        }
    )


def clean_products(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build the silver products table. Rows with an invalid id are quarantined."""
    return _refresh_silver_tables(spark, data_dir, store_dir, "products").read(
        "products"
    )


def clean_orders(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build the silver orders table, nulling unparseable order intervals and quarantining invalid integer rows."""
    return _refresh_silver_tables(spark, data_dir, store_dir, "orders").read("orders")


def clean_order_products(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Union the prior and train order lines into one silver table. Rows with an invalid integer are quarantined."""
    return _refresh_silver_tables(spark, data_dir, store_dir, "order_products").read(
        "order_products"
    )


def gold_refresh(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rebuild the star schema and count the total rows and rows with nulls in each table."""
    store = open_store(spark, store_dir)
    gold.refresh_gold(open_dataset(spark, data_dir), store)

    def count_rows(df: DataFrame) -> DataFrame:
        return df.agg(
            count("*").alias("row_count"),
            count_if(any_null(df.columns)).alias("rows_with_nulls"),
        )

    return union_with_label(
        {table: count_rows(store.read(table)) for table in store.tables()}
    )


def dim_products(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish the product dimension after validating its key."""
    return publish_and_read(
        "dim_products", open_dataset(spark, data_dir).catalogue, store_dir
    )


def dim_time_slot(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish the time slot dimension (day of week and hour) after validating its key."""
    orders = open_dataset(spark, data_dir).orders
    with gold.naming_slot_offenders(orders):
        return publish_and_read("dim_time_slot", star.dim_time_slot(orders), store_dir)


def dim_users(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish the customer dimension after validating its key."""
    return publish_and_read(
        "dim_users", star.dim_users(open_dataset(spark, data_dir).orders), store_dir
    )


def fact_orders(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish the order fact table after validating its key."""
    return publish_and_read(
        "fact_orders", star.fact_orders(open_dataset(spark, data_dir).orders), store_dir
    )


def fact_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order line fact table, enriching each line with its order's customer and time slot."""
    data = open_dataset(spark, data_dir)
    return star.fact_order_items(data.lines, data.orders)


def gold_refresh_v1(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rebuild the v1 star schema and read it back as one denormalized table."""
    store = open_store(spark, store_dir)
    gold.refresh_gold_v1(open_dataset(spark, data_dir), store)
    return gold.flatten_v1(store)


def dim_users_v1(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish the v1 customer dimension after validating its key."""
    return publish_and_read(
        "dim_users", star.dim_users_v1(open_dataset(spark, data_dir).orders), store_dir
    )


def dim_time_slot_v1(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish the v1 time slot dimension, which treats days 0 and 1 as the weekend, after validating its key."""
    orders = open_dataset(spark, data_dir).orders
    with gold.naming_slot_offenders(orders):
        return publish_and_read(
            "dim_time_slot", star.dim_time_slot_v1(orders), store_dir
        )


def fact_order_items_v1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the wide order line fact table of the v1 schema."""
    data = open_dataset(spark, data_dir)
    return star.fact_order_items_v1(data.lines, data.orders)


def write_clustered(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write the order lines clustered by product and order, and summarise the written table per product."""
    lines = open_dataset(spark, data_dir).lines
    clustered_df = publish_and_read(
        "order_products", cluster_by_key(lines, "product_id", "order_id"), store_dir
    )
    return clustered_df.groupBy("product_id").agg(
        count("*").alias("line_count"),
        F.min("order_id").alias("min_order_id"),
        F.max("order_id").alias("max_order_id"),
        F.max(LOADED_AT).alias("last_loaded_at"),
    )


def _refresh_silver_tables(
    spark: SparkSession, data_dir: str, store_dir: str | None, *tables: str
) -> Store:
    store = open_store(spark, store_dir)
    silver.refresh_silver(open_text_tables(spark, data_dir), store, tables)
    return store
