"""Read a folder of plain Parquet tables, such as an export from another warehouse: one ``<name>.parquet`` per table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from basketry import schemas
from basketry.session import limit_task_size, enable_skew_join_optimization
from basketry.sources.files import FileSystem, escape_glob

# Map silver and bronze table names to their file names in the folder.
SILVER_TABLE_NAMES = {
    "aisles": "aisles",
    "departments": "departments",
    "products": "products",
    "orders": "order_headers",
    "order_products": "order_products",
}
BRONZE_TABLE_NAMES = {
    table: "bronze_" + table.replace("__", "_") for table in schemas.BRONZE_SCHEMAS
}

MAX_BYTES_PER_TRIGGER = 256 * 2**30


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a reader that accepts files of any age. By default, Spark skips files a week older than the newest."""
    return spark.readStream.option("maxFileAge", "36500d")


def require_no_wildcards(folder: str) -> str:
    """Reject a path with glob characters, which make Spark's file stream read each file in a micro-batch repeatedly."""
    if escape_glob(folder) != folder:
        raise ValueError(
            f"cannot stream from a path with wildcard characters: {folder}"
        )
    return folder


class TableFolder:
    """Reads tables with their declared schemas, in batch mode or, if ``streaming`` is true, as file streams."""

    def __init__(self, spark: SparkSession, folder: str, streaming: bool = False):
        if streaming:
            require_no_wildcards(folder)
        self._spark = enable_skew_join_optimization(spark)
        self._root = folder.rstrip("/")
        self._folder = escape_glob(self._root)
        self._streaming = streaming

    def typed_table(self, table: str) -> DataFrame:
        path = f"{self._root}/{SILVER_TABLE_NAMES[table]}.parquet"
        if (fs := FileSystem(self._spark, path)).exists(path):
            limit_task_size(self._spark, fs.size(path))
        return self._read(SILVER_TABLE_NAMES[table], schemas.SILVER_SCHEMAS[table])

    def text_table(self, table: str) -> DataFrame:
        return self._read(BRONZE_TABLE_NAMES[table], schemas.BRONZE_SCHEMAS[table])

    def file_lines(self) -> DataFrame:
        """Read the raw lines of inbound files from the ``inbound_lines`` table."""
        return self._read("inbound_lines", schemas.FILE_LINES)

    def _read(self, name: str, schema: StructType) -> DataFrame:
        if not self._streaming:
            return self._spark.read.schema(schema).parquet(
                f"{self._folder}/{name}.parquet"
            )
        # A file stream requires a folder or a glob. The braces make the path a glob, so that a single file works too.
        reader = (
            create_file_stream_reader(self._spark)
            .schema(schema)
            .option("maxBytesPerTrigger", MAX_BYTES_PER_TRIGGER)
        )
        return reader.parquet(f"{self._folder}/{{{name}.parquet}}")
