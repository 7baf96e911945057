"""Streaming jobs that process the currently available input files. Each returns the output its stream has written."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, count_if

from basketry.dataset import open_dataset
from basketry.operators.quality import union_with_label
from basketry.plans.silver import quarantine_table_name
from basketry.queries import open_store
from basketry.schemas import SOURCE_FILE
from basketry.sources.tables import TableFolder
from basketry.streaming import lines, orders


def stream_silver_lines(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Stream order lines from bronze to silver and count the written and rejected rows per source file."""
    source = TableFolder(spark, data_dir, streaming=True)
    store = open_store(spark, store_dir)
    prior = source.text_table("order_products__prior")
    train = source.text_table("order_products__train")
    lines.stream_silver_lines(prior, train, store).awaitTermination()
    outcomes = {
        "written": store.read("order_products").select(SOURCE_FILE, "order_id"),
        "rejected": store.read(quarantine_table_name("order_products")).select(
            SOURCE_FILE
        ),
    }
    count_exprs = (
        count_if(col("outcome") == outcome).alias(f"rows_{outcome}")
        for outcome in outcomes
    )
    grouped_by_file = union_with_label(outcomes, "outcome").groupBy(
        col(SOURCE_FILE).alias("source_file_name")
    )
    return grouped_by_file.agg(
        *count_exprs, count_distinct("order_id").alias("order_count")
    )


def stream_line_dedup(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Deduplicate the order line stream by order and product, keeping the first delivery."""
    store = open_store(spark, store_dir)
    lines.stream_first_deliveries(
        _read_stream(spark, data_dir, "order_products"), store
    ).awaitTermination()
    return store.read("first_deliveries")


def stream_order_items(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Join the order line and header streams, with a tolerance of three days in either direction."""
    store = open_store(spark, store_dir)
    line_stream = _read_stream(spark, data_dir, "order_products")
    header_stream = _read_stream(spark, data_dir, "orders")
    lines.stream_order_items(line_stream, header_stream, store).awaitTermination()
    return store.read("order_items")


def stream_department_weeks(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Aggregate the order line stream into weekly line and reorder counts per department."""
    store = open_store(spark, store_dir)
    catalogue = open_dataset(spark, data_dir).catalogue
    lines.stream_department_weeks(
        _read_stream(spark, data_dir, "order_products"), catalogue, store
    ).awaitTermination()
    return store.read("department_weeks")


def stream_order_trend(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Maintain running order counts per time slot from the order header stream."""
    store = open_store(spark, store_dir)
    orders.stream_order_trend(
        _read_stream(spark, data_dir, "orders"), store
    ).awaitTermination()
    return store.read("slot_counts")


def stream_user_profiles(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Maintain each customer's order count, order frequency and segment from the order header stream."""
    store = open_store(spark, store_dir)
    orders.stream_user_profiles(
        _read_stream(spark, data_dir, "orders"), store
    ).awaitTermination()
    return store.read("user_profiles")


def _read_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return TableFolder(spark, data_dir, streaming=True).typed_table(table)
