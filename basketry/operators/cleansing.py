"""Convert string-typed bronze rows to typed silver rows, casting each column according to the silver schema.

Rows with a malformed integer are rejected. No other rows are dropped, and there is no deduplication or shuffle.
"""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat_ws,
    count,
    inline,
    lit,
    struct,
    substring,
    when,
)
from pyspark.sql.types import DoubleType, IntegralType, StructField, StructType

from basketry.functions.casts import finite_double, parse_strict_integer
from basketry.schemas import (
    LINEAGE_COLUMNS,
    SILVER_SCHEMAS,
    BRONZE_TO_SILVER_TABLE,
    SOURCE_FILE,
    data_columns,
)

# Maximum length, in characters, of each silver text column. Longer values are truncated.
MAX_TEXT_LENGTHS = {
    "aisle": 255,
    "department": 255,
    "product_name": 500,
    "eval_set": 50,
    SOURCE_FILE: 255,
}


def group_by_silver_table(bronze: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Union the bronze inputs of each silver table. Prior and train lines are combined without deduplication."""
    return {
        table: reduce(
            DataFrame.unionByName,
            (
                bronze[source]
                for source, target in BRONZE_TO_SILVER_TABLE.items()
                if target == table
            ),
        )
        for table in SILVER_SCHEMAS
    }


def clean(
    raw: DataFrame,
    schema: StructType,
    text_lengths: Mapping[str, int] = MAX_TEXT_LENGTHS,
) -> DataFrame:
    """Cast the valid rows of ``raw`` to a silver schema. Unparseable decimals become null; long text is truncated."""
    return raw.filter(is_valid(schema)).select(
        *(_cast_field(field, text_lengths).alias(field.name) for field in schema)
    )


def get_rejected_rows(
    raw: DataFrame, schema: StructType, required: str | None = None
) -> DataFrame:
    """Return the rows that :func:`clean` rejects, unchanged, with a ``reason`` listing their invalid columns.

    If ``required`` is given, rows with a null in that column are also rejected.
    """
    checks = [
        (_is_invalid(field), f"invalid {field.name}")
        for field in _integer_fields(schema)
    ]
    if required:
        checks.append((col(required).isNull(), f"missing {required}"))
    reason = concat_ws(", ", *(when(failed, message) for failed, message in checks))
    rejected = raw.filter(reduce(or_, (failed for failed, _ in checks)))
    return rejected.select(
        *data_columns(schema), *LINEAGE_COLUMNS, reason.alias("reason")
    )


def summarize_invalid_values(raw: DataFrame, schema: StructType) -> DataFrame:
    """Count rows by source file, column and malformed value, so the data provider can fix them."""
    invalid_values = (
        when(
            _is_invalid(field),
            struct(
                lit(field.name).alias("column_name"), raw[field.name].alias("raw_value")
            ),
        )
        for field in _integer_fields(schema)
    )
    return (
        raw.filter(~is_valid(schema))
        .select(
            col(SOURCE_FILE).alias("source_file_name"),
            inline(array_compact(array(*invalid_values))),
        )
        .groupBy("source_file_name", "column_name", "raw_value")
        .agg(count("*").alias("row_count"))
    )


def is_valid(schema: StructType) -> Column:
    """Return a predicate that checks every integer column of a raw row is null, or well-formed and in range."""
    return ~reduce(or_, (_is_invalid(field) for field in _integer_fields(schema)))


def _integer_fields(schema: StructType) -> list[StructField]:
    return [field for field in schema if isinstance(field.dataType, IntegralType)]


def _is_invalid(field: StructField) -> Column:
    raw_value = col(field.name)
    return (
        raw_value.isNotNull() & parse_strict_integer(raw_value, field.dataType).isNull()
    )


def _cast_field(field: StructField, text_lengths: Mapping[str, int]) -> Column:
    raw_value = col(field.name)
    if field.name in text_lengths:
        return substring(raw_value, 1, text_lengths[field.name])
    return (
        finite_double(raw_value)
        if isinstance(field.dataType, DoubleType)
        else raw_value.try_cast(field.dataType)
    )
