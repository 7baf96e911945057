"""Reconcile every delivered order header and line from its source file to the fact tables of the star schema."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    max_by,
    regexp_replace,
    when,
    zeroifnull,
)

from basketry import schemas
from basketry.functions.measures import total
from basketry.operators.quality import union_with_label
from basketry.operators.versions import get_latest_records
from basketry.plans.bronze import FAILED, LOADED, file_log
from basketry.plans.silver import quarantine_table_name
from basketry.schemas import LOADED_AT, SOURCE_FILE
from basketry.session import create_local_df
from basketry.sources.drops import CSV_EXTENSION, FILE_KEY
from basketry.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

RECONCILIATION = "load_reconciliation"
TOTALS = "load_reconciliation_totals"
OUTCOMES = ("in_failed_file", "rejected", "without_order", "superseded", "in_gold")

_HEADER_TABLES = ["orders"]
_LINE_TABLES = [
    table
    for table, target in schemas.BRONZE_TO_SILVER_TABLE.items()
    if target == "order_products"
]


def reconcile_loads(warehouse: Warehouse) -> DataFrame:
    """Return the ``record_count`` of each order header or line file, broken down by ``OUTCOMES``.

    The result is written to the reports store, along with control totals that compare expected and stored row counts
    per layer. Mismatches are logged; they mean that a layer is stale or has lost rows. No layer is modified.
    """
    count_dfs = [
        _get_delivered_counts(warehouse),
        *_count_rejected_rows(warehouse),
        *_count_header_outcomes(warehouse),
        _count_line_outcomes(warehouse),
    ]
    grouped_by_file = union_with_label(
        {str(i): df for i, df in enumerate(count_dfs)}
    ).groupBy(*FILE_KEY)
    file_counts = grouped_by_file.agg(
        *(total(name).alias(name) for name in ("record_count", *OUTCOMES))
    )
    with warehouse.reports.batch() as batch:
        written_df = batch.replace(RECONCILIATION, file_counts)
        for mismatch in (
            batch.replace(TOTALS, _build_control_totals(written_df, warehouse))
            .filter("difference != 0")
            .collect()
        ):
            logger.warning("%s %s should have %d rows but has %d", *mismatch[:4])
    return written_df


def _get_delivered_counts(warehouse: Warehouse) -> DataFrame:
    """Return the delivered and failed record counts per file. A failed attempt is excluded once the file is redelivered."""
    attempts = file_log(warehouse).filter(
        col("table_name").isin(*_HEADER_TABLES, *_LINE_TABLES)
    )
    validated_batch_no = when(col("status").isin(LOADED, FAILED), col("batch_no"))
    failed_count = zeroifnull(
        max_by(col("record_count") - col("rows_loaded"), validated_batch_no)
    )
    record_count = F.sum("rows_loaded") + failed_count
    return attempts.groupBy(*FILE_KEY).agg(
        record_count.alias("record_count"), failed_count.alias("in_failed_file")
    )


def _count_rejected_rows(warehouse: Warehouse) -> list[DataFrame]:
    quarantine_dfs = (
        warehouse.silver.read(quarantine_table_name(table))
        for table in ("orders", "order_products")
    )
    return [
        _map_lineage_to_file_key(
            df.groupBy(SOURCE_FILE, LOADED_AT).agg(count("*").alias("rejected"))
        )
        for df in quarantine_dfs
    ]


def _count_header_outcomes(warehouse: Warehouse) -> list[DataFrame]:
    """Count every header with an order id as superseded, then reclassify the latest one per order as ``in_gold``."""
    headers = warehouse.silver.read("orders").select("order_id", LOADED_AT)
    file_key = lit(_HEADER_TABLES[0] + CSV_EXTENSION).alias("file_name"), col(
        LOADED_AT
    ).alias("dropped_at")
    row_count = count("*")
    id_count = count("order_id")
    return [
        headers.groupBy(*file_key).agg(
            (row_count - id_count).alias("without_order"), id_count.alias("superseded")
        ),
        get_latest_records(headers, "order_id")
        .groupBy(*file_key)
        .agg((-row_count).alias("superseded"), row_count.alias("in_gold")),
    ]


def _count_line_outcomes(warehouse: Warehouse) -> DataFrame:
    known_orders = (
        warehouse.silver.read("orders")
        .select("order_id", lit(1).alias("known"))
        .distinct()
    )
    line_counts = (
        warehouse.silver.read("order_products")
        .groupBy(SOURCE_FILE, LOADED_AT, "order_id")
        .count()
    )
    in_gold = F.sum(col("count") * zeroifnull("known"))
    grouped_by_file = line_counts.join(known_orders, "order_id", "left").groupBy(
        SOURCE_FILE, LOADED_AT
    )
    return _map_lineage_to_file_key(
        grouped_by_file.agg(
            (F.sum("count") - in_gold).alias("without_order"), in_gold.alias("in_gold")
        )
    )


def _map_lineage_to_file_key(counts: DataFrame) -> DataFrame:
    """Replace the lineage columns with the source file's original name and arrival time."""
    file_name = regexp_replace(SOURCE_FILE, r"_[\d_]+(?=\.csv$)", "")
    return counts.withColumns(
        {"file_name": file_name, "dropped_at": col(LOADED_AT)}
    ).drop(SOURCE_FILE, LOADED_AT)


def _build_control_totals(file_counts: DataFrame, warehouse: Warehouse) -> DataFrame:
    loaded_count = col("record_count") - col("in_failed_file")
    expected_by_layer = {
        "bronze": loaded_count,
        "silver": loaded_count - col("rejected"),
        "gold": col("in_gold"),
    }
    totals_df = file_counts.groupBy("file_name").agg(
        *(F.sum(expr).alias(layer) for layer, expr in expected_by_layer.items())
    )
    totals_by_table = {
        row.file_name.removesuffix(CSV_EXTENSION): row for row in totals_df.collect()
    }

    def compare_counts(
        layer: str, table: str, stored_df: DataFrame, sources: list[str]
    ) -> tuple:
        expected = sum(
            totals_by_table[name][layer] for name in sources if name in totals_by_table
        )
        actual = stored_df.count()
        return layer, table, expected, actual, actual - expected

    checks = [
        compare_counts("bronze", table, warehouse.text_table(table), [table])
        for table in (*_HEADER_TABLES, *_LINE_TABLES)
    ]
    for silver_table, fact_table, sources in (
        ("orders", "fact_orders", _HEADER_TABLES),
        ("order_products", "fact_order_items", _LINE_TABLES),
    ):
        checks.append(
            compare_counts(
                "silver", silver_table, warehouse.silver.read(silver_table), sources
            )
        )
        checks.append(
            compare_counts("gold", fact_table, warehouse.gold.read(fact_table), sources)
        )
    schema = "layer string, table_name string, expected_rows bigint, stored_rows bigint, difference bigint"
    return create_local_df(warehouse.spark, checks, schema).coalesce(1)
