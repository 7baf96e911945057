"""Schema definitions for the bronze (raw string) and silver (typed) tables."""

from pyspark.sql.types import (
    ByteType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

SOURCE_FILE = "_source_file_name"
LOADED_AT = "_etl_load_datetime"
LINEAGE_COLUMNS = (SOURCE_FILE, LOADED_AT)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


FILE_LINES = _build_schema(
    file_name=StringType(),
    dropped_at=TimestampNTZType(),
    line_no=LongType(),
    line_text=StringType(),
)

AISLES = _build_schema(
    aisle_id=LongType(), aisle=StringType(), _etl_load_datetime=TimestampNTZType()
)
DEPARTMENTS = _build_schema(
    department_id=LongType(),
    department=StringType(),
    _etl_load_datetime=TimestampNTZType(),
)
PRODUCTS = _build_schema(
    product_id=LongType(),
    product_name=StringType(),
    aisle_id=LongType(),
    department_id=LongType(),
    _etl_load_datetime=TimestampNTZType(),
)
ORDER_HEADERS = _build_schema(
    order_id=LongType(),
    user_id=LongType(),
    eval_set=StringType(),
    order_number=IntegerType(),
    order_dow=ByteType(),
    order_hour_of_day=ByteType(),
    days_since_prior_order=DoubleType(),
    _etl_load_datetime=TimestampNTZType(),
)
ORDER_LINES = _build_schema(
    order_id=LongType(),
    product_id=LongType(),
    add_to_cart_order=IntegerType(),
    reordered=ByteType(),
    _source_file_name=StringType(),
    _etl_load_datetime=TimestampNTZType(),
)

SILVER_SCHEMAS = {
    "aisles": AISLES,
    "departments": DEPARTMENTS,
    "products": PRODUCTS,
    "orders": ORDER_HEADERS,
    "order_products": ORDER_LINES,
}

# Each bronze table is named after its CSV file and feeds one silver table.
BRONZE_TO_SILVER_TABLE = {
    "aisles": "aisles",
    "departments": "departments",
    "products": "products",
    "orders": "orders",
    "order_products__prior": "order_products",
    "order_products__train": "order_products",
}


def data_columns(schema: StructType) -> list[str]:
    """Return the schema's column names, excluding the lineage columns."""
    return [name for name in schema.names if name not in LINEAGE_COLUMNS]


def to_bronze_schema(silver_schema: StructType) -> StructType:
    """Derive the bronze schema from a silver schema: all data columns as strings, followed by both lineage columns."""
    columns = dict.fromkeys(data_columns(silver_schema), StringType())
    return _build_schema(
        **columns, _source_file_name=StringType(), _etl_load_datetime=TimestampNTZType()
    )


BRONZE_SCHEMAS = {
    bronze: to_bronze_schema(SILVER_SCHEMAS[silver])
    for bronze, silver in BRONZE_TO_SILVER_TABLE.items()
}
