"""Input tables and shared base views for the reports."""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from basketry import schemas
from basketry.operators import baskets, star
from basketry.operators.versions import (
    get_current_orders,
    get_latest_records,
    with_order_keys,
)
from basketry.session import limit_task_size
from basketry.sources.store import Store
from basketry.sources.tables import TableFolder
from basketry.sources.warehouse import Warehouse, is_warehouse


class Dataset:
    """The five typed tables, each loaded lazily by calling ``read`` with its silver table name.

    Products, departments and aisles are unique by id. An order header may have several versions, but rows with the
    same order id and load time are identical. No constraints are assumed for order lines.
    """

    def __init__(self, read: Callable[[str], DataFrame]):
        self._read = read

    @cached_property
    def headers(self) -> DataFrame:
        return self._read("orders")

    @cached_property
    def lines(self) -> DataFrame:
        return self._read("order_products")

    @cached_property
    def products(self) -> DataFrame:
        return self._read("products")

    @cached_property
    def departments(self) -> DataFrame:
        return self._read("departments")

    @cached_property
    def aisles(self) -> DataFrame:
        return self._read("aisles")

    @cached_property
    def orders(self) -> DataFrame:
        """The current version of each order."""
        return get_current_orders(self.headers)

    @cached_property
    def items(self) -> DataFrame:
        """Order lines joined to their orders, excluding orphan lines."""
        return star.order_items(self.lines, self.orders)

    @cached_property
    def catalogue(self) -> DataFrame:
        """The product dimension."""
        return star.dim_products(self.products, self.departments, self.aisles)

    @cached_property
    def users(self) -> DataFrame:
        """The customer dimension."""
        return star.dim_users(self.orders)

    @cached_property
    def pairs(self) -> DataFrame:
        """The market basket fact table."""
        return baskets.fact_market_basket(self.lines)

    def pairs_of(self, product_id: int | None) -> DataFrame:
        """Return at least the given product's rows of :attr:`pairs`, without computing the full table."""
        return baskets.count_pairs_for_product(self.lines, product_id)


class SilverDataset(Dataset):
    """A warehouse's silver layer. Silver keeps all versions, even conflicts within a load; this view uses the latest."""

    def __init__(self, silver: Store):
        def read_table(table: str) -> DataFrame:
            if table in silver.tables():
                limit_task_size(silver.spark, sum(silver.sizes(table)))
            df = silver.read(table, schemas.SILVER_SCHEMAS[table])
            return (
                df
                if table in ("orders", "order_products")
                else get_latest_records(df, key=df.columns[0])
            )

        super().__init__(read_table)

    @cached_property
    def orders(self) -> DataFrame:
        return with_order_keys(get_latest_records(self.headers, "order_id")).drop(
            schemas.LOADED_AT
        )


class StoredStarSchema:
    """The :class:`Dataset` views that can be read from a stored star schema without re-joining the fact tables.

    ``lines`` excludes orphan lines. Weekday and hour are both null if either is missing.
    """

    TABLES = (
        "dim_products",
        "dim_users",
        "dim_time_slot",
        "fact_orders",
        "fact_order_items",
        "fact_market_basket",
    )

    def __init__(self, gold: Store):
        if missing := [table for table in self.TABLES if table not in gold.tables()]:
            raise LookupError(f"no table {', '.join(missing)} in {gold.root}")
        limit_task_size(gold.spark, sum(gold.sizes("fact_order_items")))
        self.catalogue, self.users, slots, orders, self.lines, self.pairs = map(
            gold.read, self.TABLES
        )
        self.products = self.catalogue
        # Grouping guarantees a unique join key, so Spark can eliminate the join when a report uses neither column.
        unique_slots = (
            slots.groupBy("time_slot_id")
            .max("order_dow", "order_hour_of_day")
            .toDF(*slots.columns[:3])
        )
        self.orders, self.items = (
            fact.join(unique_slots, "time_slot_id", "left")
            for fact in (orders, self.lines)
        )

    def pairs_of(self, product_id: int | None) -> DataFrame:
        """Return the given product's pairs. The table is clustered by product, so this scans a single key range."""
        return self.pairs.filter(self.pairs["product_id_a"] == product_id)


StarSchema = Dataset | StoredStarSchema


def open_star_schema(spark: SparkSession, folder: str) -> StarSchema:
    """Open a warehouse's gold layer as of its last refresh, falling back to the same views over the typed tables."""
    if is_warehouse(spark, folder) and set(StoredStarSchema.TABLES) <= set(
        (gold := Warehouse(spark, folder).gold).tables()
    ):
        return StoredStarSchema(gold)
    return open_dataset(spark, folder)


def open_dataset(spark: SparkSession, folder: str) -> Dataset:
    """Open the typed tables in ``folder``, which is either a warehouse or a folder of Parquet tables."""
    if is_warehouse(spark, folder):
        return SilverDataset(Warehouse(spark, folder).silver)
    return Dataset(TableFolder(spark, folder).typed_table)


def open_text_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Open the six raw text tables in ``folder``, which is either a warehouse or a folder of Parquet tables."""
    source = (
        Warehouse(spark, folder)
        if is_warehouse(spark, folder)
        else TableFolder(spark, folder)
    )
    return {table: source.text_table(table) for table in schemas.BRONZE_SCHEMAS}
