"""Explore the CSV files in an inbound folder without loading or moving them.

Malformed files are skipped, as are hidden files, which only the loader may rename.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from basketry.operators import csv_files
from basketry.sources.drops import is_hidden, list_inbound_files, read_lines
from basketry.sources.scratch import materialize


def read_raw_csv(
    spark: SparkSession, inbound: str, table: str, columns: Sequence[str]
) -> DataFrame:
    """Read the given columns from all of a table's files as raw strings, with lineage columns."""
    return csv_files.read_records(*_read_valid_files(spark, inbound, table), columns)


def read_inferred_csv(spark: SparkSession, inbound: str, table: str) -> DataFrame:
    """Read all of a table's files, inferring each column's type from all of its values."""
    return csv_files.read_with_inferred_schema(
        *_read_valid_files(spark, inbound, table)
    )


def profile_inputs(spark: SparkSession, inbound: str) -> DataFrame:
    """Return the inferred type, row count and non-null count for every column of every file."""
    return csv_files.profile_columns(*_read_valid_files(spark, inbound))


def _read_valid_files(
    spark: SparkSession, inbound: str, table: str | None = None
) -> tuple[DataFrame, DataFrame]:
    inbound_files = (
        file
        for file in list_inbound_files(spark, inbound)
        if file.table_name is not None and not is_hidden(file)
    )
    lines = read_lines(
        spark, [file for file in inbound_files if table in (None, file.table_name)]
    )
    return lines, materialize(
        csv_files.inspect_files(lines).filter(col("fault").isNull())
    )
