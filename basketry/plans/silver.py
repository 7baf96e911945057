"""Load the silver layer from the bronze tables, as a full refresh or incrementally.

A *delivery* is the set of rows in one bronze table that share a source file and load time. The silver store records
consumed deliveries in the same batch as their rows, so backdated deliveries are picked up and none is processed twice.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, isnull, lit

from basketry import schemas
from basketry.functions.measures import total
from basketry.operators import cleansing
from basketry.operators.quality import any_null, union_with_label
from basketry.operators.versions import is_loaded_between
from basketry.schemas import LINEAGE_COLUMNS, LOADED_AT
from basketry.session import map_concurrently
from basketry.sources.store import Store

CONSUMED_DELIVERIES_TABLE = "consumed_deliveries"
DELIVERY_KEY = ["table_name", *LINEAGE_COLUMNS]


def quarantine_table_name(table: str) -> str:
    """Return the name of the table that holds the raw rejected rows of ``table``, with their source file and reason."""
    return f"{table}_quarantine"


def list_deliveries(bronze: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``DELIVERY_KEY`` and ``row_count`` of each delivery, reading only the lineage columns."""
    lineage = union_with_label(
        {table: df.select(*LINEAGE_COLUMNS) for table, df in bronze.items()}
    )
    return lineage.groupBy(*DELIVERY_KEY).agg(count("*").alias("row_count"))


def refresh_silver(
    bronze: Mapping[str, DataFrame],
    silver: Store,
    tables: Sequence[str] = (*schemas.SILVER_SCHEMAS,),
    deliveries: DataFrame | None = None,
) -> None:
    """Overwrite the silver ``tables`` and their quarantine tables. If any write fails, the layer is left unchanged.

    Pass the ``deliveries`` contained in ``bronze`` so that :func:`update_silver` can resume incrementally.
    """
    raw_tables = cleansing.group_by_silver_table(bronze)
    with silver.batch() as batch:
        _cast_and_quarantine(
            {table: raw_tables[table] for table in tables}, silver, batch.replace
        )
        batch.drop(CONSUMED_DELIVERIES_TABLE)
        if deliveries is not None:
            batch.append(CONSUMED_DELIVERIES_TABLE, deliveries)


def update_silver(
    bronze: Mapping[str, DataFrame], silver: Store, deliveries: DataFrame | None = None
) -> None:
    """Append all unconsumed deliveries, regardless of load time. The result matches a full refresh.

    A warehouse passes ``deliveries`` from its file log; otherwise they are derived from ``bronze``. Falls back to a
    full refresh if the consumed deliveries table is missing or the row count of a consumed delivery has changed.
    """
    deliveries = list_deliveries(bronze) if deliveries is None else deliveries
    consumed = silver.read(
        CONSUMED_DELIVERIES_TABLE, deliveries.schema
    ).withColumnRenamed("row_count", "consumed")
    pending = deliveries.join(consumed, DELIVERY_KEY, "left").filter(
        "row_count IS DISTINCT FROM consumed"
    )
    if (
        CONSUMED_DELIVERIES_TABLE in silver.tables()
        and pending.dropna(subset="consumed").isEmpty()
    ):
        _append_deliveries(bronze, silver, pending.drop("consumed"))
    else:
        refresh_silver(bronze, silver, deliveries=deliveries)


def reconcile_row_counts(bronze: Mapping[str, DataFrame], silver: Store) -> DataFrame:
    """Count the rows read, written and rejected per silver table. The counts are independent, to expose lost rows."""
    counts = {}
    for table, raw_df in cleansing.group_by_silver_table(bronze).items():
        silver_df = silver.read(table)
        counts_by_source = {
            "bronze": raw_df.agg(count("*").alias("rows_read")),
            "silver": silver_df.agg(
                count("*").alias("rows_written"),
                count_distinct(silver_df.columns[0]).alias("distinct_ids"),
            ),
            "quarantine": silver.read(quarantine_table_name(table)).agg(
                count("*").alias("rows_rejected")
            ),
        }
        counts[table] = union_with_label(counts_by_source, "source")
    measures = ("rows_read", "rows_written", "rows_rejected", "distinct_ids")
    return (
        union_with_label(counts)
        .groupBy("table_name")
        .agg(*(total(name).alias(name) for name in measures))
    )


def summarise_loads(silver: Store) -> DataFrame:
    """Count written rows, rejected rows, distinct ids and rows with nulls per silver table and load time."""
    outcomes = {}
    for table, schema in schemas.SILVER_SCHEMAS.items():
        valid_df = silver.read(table).select(
            LOADED_AT, col(schema.names[0]), any_null(schema.names)
        )
        rejected_df = silver.read(quarantine_table_name(table)).select(
            LOADED_AT, lit(None), lit(None)
        )
        outcomes[table] = valid_df.toDF("loaded_at", "id", "has_null").union(
            rejected_df
        )
    grouped_by_load = union_with_label(outcomes).groupBy("table_name", "loaded_at")
    return grouped_by_load.agg(
        count("has_null").alias("rows_written"),
        count_if(isnull("has_null")).alias("rows_rejected"),
        count_distinct("id").alias("distinct_ids"),
        count_if("has_null").alias("rows_with_nulls"),
    )


def _append_deliveries(
    bronze: Mapping[str, DataFrame], silver: Store, pending: DataFrame
) -> None:
    if not (
        load_ranges := pending.groupBy("table_name")
        .agg(F.min(LOADED_AT), F.max(LOADED_AT))
        .collect()
    ):
        return
    with silver.batch() as batch:
        batch_deliveries = batch.append(CONSUMED_DELIVERIES_TABLE, pending)
        new_rows = {table: df.limit(0) for table, df in bronze.items()}
        for table, start, end in load_ranges:
            table_deliveries = batch_deliveries.filter(col("table_name") == table)
            new_rows[table] = (
                bronze[table]
                .filter(is_loaded_between(start, end))
                .join(table_deliveries, list(LINEAGE_COLUMNS), "left_semi")
            )
        raw_tables = cleansing.group_by_silver_table(new_rows)
        affected_tables = {
            schemas.BRONZE_TO_SILVER_TABLE[row.table_name] for row in load_ranges
        }
        _cast_and_quarantine(
            {table: raw_tables[table] for table in affected_tables},
            silver,
            batch.append,
        )


def _cast_and_quarantine(
    raw_tables: Mapping[str, DataFrame],
    silver: Store,
    write: Callable[[str, DataFrame], DataFrame],
) -> None:
    """Cast and write each table. Raw rows are revalidated for the quarantine only if the counts show dropped rows."""

    def process_table(table: str) -> None:
        schema = schemas.SILVER_SCHEMAS[table]
        all_rows_valid = (
            write(table, cleansing.clean(raw_tables[table], schema)).count()
            == raw_tables[table].count()
        )
        write(
            quarantine_table_name(table),
            cleansing.get_rejected_rows(
                raw_tables[table].limit(0) if all_rows_valid else raw_tables[table],
                schema,
            ),
        )

    map_concurrently(silver.spark, process_table, raw_tables)
