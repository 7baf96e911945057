"""The daily pipeline: from inbound CSV files to bronze tables, typed silver tables, the star schema and product pairs."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from basketry import schemas
from basketry.dataset import SilverDataset
from basketry.operators.quality import union_with_label
from basketry.plans.bronze import LOADED, file_log, load_bronze
from basketry.plans.gold import refresh_gold, refresh_pairs
from basketry.plans.silver import DELIVERY_KEY, refresh_silver, update_silver
from basketry.sources.warehouse import Warehouse, bronze_table_name

logger = logging.getLogger(__name__)

LAYERS = ("bronze", "silver", "gold", "pairs")


class LayerBuildError(RuntimeError):
    """Raised when a layer fails to build. That layer and all downstream layers are left unchanged."""


def run_daily(spark: SparkSession, inbound: str, warehouse_folder: str) -> DataFrame:
    """Update the warehouse from the inbound folder and return the counts from :func:`count_table_rows`.

    The run is idempotent and can be restarted at any point: no file is loaded into bronze or silver twice, and gold is
    rebuilt.
    """
    warehouse = Warehouse(spark, warehouse_folder)
    with _wrap_layer_errors("bronze"):
        load_bronze(inbound, warehouse)
    with _wrap_layer_errors("silver"):
        update_silver(
            warehouse.text_tables(), warehouse.silver, _read_deliveries(warehouse)
        )
    with _wrap_layer_errors("gold"):
        refresh_gold(SilverDataset(warehouse.silver), warehouse.gold, with_pairs=True)
    return count_table_rows(warehouse)


def rebuild_layer(
    spark: SparkSession, warehouse_folder: str, layer: str, inbound: str | None = None
) -> DataFrame:
    """Rebuild one of the ``LAYERS`` from its upstream data and return the counts from :func:`count_table_rows`.

    'bronze' loads the files in ``inbound``. 'gold' rebuilds the star schema without the pair table, and 'pairs' rebuilds
    only the pair table. All other tables are left unchanged.
    """
    if layer not in LAYERS or (layer == "bronze") != (inbound is not None):
        raise ValueError(
            f"name one of {LAYERS}, and an inbound folder for 'bronze' only"
        )
    warehouse = Warehouse(spark, warehouse_folder)
    with _wrap_layer_errors(layer):
        if layer == "bronze":
            load_bronze(inbound, warehouse)
        elif layer == "silver":
            refresh_silver(
                warehouse.text_tables(),
                warehouse.silver,
                deliveries=_read_deliveries(warehouse),
            )
        elif layer == "gold":
            refresh_gold(SilverDataset(warehouse.silver), warehouse.gold)
        else:
            refresh_pairs(SilverDataset(warehouse.silver).lines, warehouse.gold)
    return count_table_rows(warehouse)


def count_table_rows(warehouse: Warehouse) -> DataFrame:
    """Return the row count of every table in the three layers, and its distinct order count if it has an ``order_id``."""
    tables_by_layer = {
        "bronze": {
            table: warehouse.bronze.read(bronze_table_name(table))
            for table in warehouse.text_table_names()
        },
        "silver": {
            table: warehouse.silver.read(table, schema)
            for table, schema in schemas.SILVER_SCHEMAS.items()
        },
        "gold": {
            table: warehouse.gold.read(table) for table in warehouse.gold.tables()
        },
    }
    counts = {
        layer: {name: _count_rows_and_orders(df) for name, df in tables.items()}
        for layer, tables in tables_by_layer.items()
    }
    return union_with_label(
        {layer: union_with_label(tables) for layer, tables in counts.items() if tables},
        "layer",
    )


def _read_deliveries(warehouse: Warehouse) -> DataFrame:
    loaded_df = file_log(warehouse).filter(
        (col("status") == LOADED) & col("table_name").isin(*schemas.BRONZE_SCHEMAS)
    )
    return loaded_df.select(
        "table_name", "archive_name", "dropped_at", "rows_loaded"
    ).toDF(*DELIVERY_KEY, "row_count")


def _count_rows_and_orders(df: DataFrame) -> DataFrame:
    order_count = (
        count_distinct("order_id")
        if "order_id" in df.columns
        else lit(None).cast("bigint")
    )
    return df.agg(count("*").alias("row_count"), order_count.alias("order_count"))


@contextmanager
def _wrap_layer_errors(name: str) -> Iterator[None]:
    logger.info("Building the %s layer", name)
    try:
        yield
    except Exception as error:
        raise LayerBuildError(f"the {name} layer failed: {error}") from error
