"""The directory layout of a warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from basketry import schemas
from basketry.session import enable_skew_join_optimization
from basketry.sources.files import FileSystem
from basketry.sources.store import Store

_BRONZE_TABLE_PREFIX = "bronze_"


class Warehouse:
    """One store per layer, plus the processing, archive and error folders. All are created on first use."""

    def __init__(self, spark: SparkSession, root: str):
        root = root.rstrip("/")
        self.spark = enable_skew_join_optimization(spark)
        self.bronze = Store(spark, f"{root}/bronze")
        self.silver = Store(spark, f"{root}/silver")
        self.gold = Store(spark, f"{root}/gold")
        self.gold_v1 = Store(spark, f"{root}/gold_v1")
        self.reports = Store(spark, f"{root}/reports")
        self.processing_folder = f"{root}/processing"
        self.archive_folder = f"{root}/archive"
        self.error_folder = f"{root}/error"

    def text_table_names(self) -> list[str]:
        """Return the names of the bronze tables for which a file has been loaded."""
        stored_tables = self.bronze.tables()
        return [
            name.removeprefix(_BRONZE_TABLE_PREFIX)
            for name in stored_tables
            if name.startswith(_BRONZE_TABLE_PREFIX)
        ]

    def text_table(self, table: str) -> DataFrame:
        """Read a standard bronze table with its declared schema: empty if never loaded, null in missing columns."""
        schema = schemas.BRONZE_SCHEMAS[table]
        bronze_df = self.bronze.read(bronze_table_name(table), schema)
        null_string = lit(None).cast("string")
        return bronze_df.select(
            *(
                name if name in bronze_df.columns else null_string.alias(name)
                for name in schema.names
            )
        )

    def text_tables(self) -> dict[str, DataFrame]:
        """Read all six standard bronze tables."""
        return {table: self.text_table(table) for table in schemas.BRONZE_SCHEMAS}


def is_warehouse(spark: SparkSession, folder: str) -> bool:
    """Return whether files have been loaded into ``folder``."""
    return FileSystem(spark, folder).exists(f"{folder}/bronze")


def bronze_table_name(table: str) -> str:
    """Return a table's name in the bronze store. The prefix prevents collisions with the loader's own log table."""
    return _BRONZE_TABLE_PREFIX + table
