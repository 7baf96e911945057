"""Data quality reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from basketry import schemas
from basketry.dataset import open_dataset, open_text_tables
from basketry.operators import cleansing, quality, redeliveries
from basketry.operators.quality import union_with_label
from basketry.sources.tables import BRONZE_TABLE_NAMES, TableFolder


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows loaded per bronze table and source file."""
    bronze = open_text_tables(spark, data_dir)
    return union_with_label(
        {
            BRONZE_TABLE_NAMES[table]: quality.load_summary(df)
            for table, df in bronze.items()
        }
    )


def cast_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the raw values that fail strict casting, by table, file and column."""
    return union_with_label(
        {
            BRONZE_TABLE_NAMES[table]: cleansing.summarize_invalid_values(
                df, schemas.SILVER_SCHEMAS[schemas.BRONZE_TO_SILVER_TABLE[table]]
            )
            for table, df in open_text_tables(spark, data_dir).items()
        }
    )


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that were redelivered with identical content."""
    return redeliveries.find_redelivered_files(
        TableFolder(spark, data_dir).file_lines()
    )


def null_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order headers and lines with a null in a column that the star schema uses as a key."""
    data = open_dataset(spark, data_dir)
    violations = {
        "order_headers": quality.null_key_violations(
            data.headers, ["user_id", "order_dow", "order_hour_of_day"]
        ),
        "order_products": quality.null_key_violations(
            data.lines, ["order_id", "product_id"]
        ),
    }
    loaded_at = col(schemas.LOADED_AT).alias("loaded_at")
    return union_with_label(violations).select(
        "table_name", "order_id", "product_id", loaded_at, "null_columns"
    )


def duplicate_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate order and line keys, distinguishing identical redeliveries from conflicting versions."""
    data = open_dataset(spark, data_dir)
    return union_with_label(
        {
            "order_products": quality.duplicate_key_violations(
                data.lines, ["order_id", "product_id"]
            ),
            "order_headers": quality.duplicate_key_violations(
                data.headers, ["order_id"]
            ),
        }
    )


def profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the silver tables: data type, row count, non-null count and distinct count."""
    data = open_dataset(spark, data_dir)
    tables = {
        "order_headers": data.headers,
        "order_products": data.lines,
        "products": data.products,
        "aisles": data.aisles,
        "departments": data.departments,
    }
    return union_with_label(
        {table: quality.profile_table(df) for table, df in tables.items()}
    )


def orphan_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orphaned keys, whose rows the star schema would drop or label as unknown."""
    data = open_dataset(spark, data_dir)
    return quality.orphan_report(
        data.lines, data.orders, data.products, data.departments, data.aisles
    )


def value_range_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and out-of-range values in order headers and lines per load date."""
    data = open_dataset(spark, data_dir)
    return quality.value_range_checks(data.headers, data.lines)


def order_sequence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers with missing or duplicate order numbers, or inconsistent days-since-prior-order values."""
    return quality.order_sequence_audit(open_dataset(spark, data_dir).orders)


def cart_position_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose cart positions are not a contiguous sequence starting at 1."""
    return quality.cart_position_audit(open_dataset(spark, data_dir).lines)


def reorder_flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order lines whose reordered flag is inconsistent with the customer's purchase history."""
    return quality.reorder_flag_audit(open_dataset(spark, data_dir).items)


def late_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how early or late order lines arrive relative to their header, to determine how long a load must wait."""
    data = open_dataset(spark, data_dir)
    return quality.late_line_report(data.lines, data.headers)


def load_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily header and line volumes with the previous two weeks to detect missing or duplicate deliveries."""
    data = open_dataset(spark, data_dir)
    tables = {"order_headers": data.headers, "order_products": data.lines}
    return union_with_label(
        {table: quality.load_volumes(df) for table, df in tables.items()}
    )


def ambiguous_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products with ambiguous names, along with their sales and the canonical product for each name."""
    data = open_dataset(spark, data_dir)
    return quality.ambiguous_product_names(data.products, data.lines)
