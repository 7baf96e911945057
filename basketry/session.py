"""SparkSession configuration and helpers that depend only on a session."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from math import ceil
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

# Split skewed join partitions even if that adds a shuffle for a downstream aggregation.
FORCE_SKEW_JOIN_SETTING = "spark.sql.adaptive.forceOptimizeSkewedJoin"

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    FORCE_SKEW_JOIN_SETTING: "true",
    # Keep streaming state on disk. The default provider holds all state on the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Iterative and streaming jobs rerun the same plans, and the codegen cache holds only 100 classes by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression makes building a plan about ten times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

# Spark sizes tasks by compressed bytes. An order line takes about 4 bytes in Parquet and 10 in a shuffle, but up to 400
# in a task's hash tables and sort buffers. These values target about 1M lines per task; the defaults allow 7M to 30M.
TASK_SIZE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32m",
}

# AQE coalesces an aggregation's shuffle partitions but never splits them, so the initial count must be high enough.
INITIAL_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
TABLE_BYTES_PER_PARTITION = 2**22

MAX_CONCURRENT_ACTIONS = 8


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's settings. If ``master`` is omitted, spark-submit provides it."""
    builder = SparkSession.builder.appName("basketry").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def enable_skew_join_optimization(spark: SparkSession) -> SparkSession:
    """Enable ``FORCE_SKEW_JOIN_SETTING`` unless it is already set on the session. Called by the table readers."""
    if spark.conf.get(FORCE_SKEW_JOIN_SETTING, None) is None:
        spark.conf.set(FORCE_SKEW_JOIN_SETTING, "true")
    return spark


def limit_task_size(spark: SparkSession, table_bytes: int) -> None:
    """Scale the number of tasks with table size to keep each task bounded. Called by the typed table readers.

    Applies any ``TASK_SIZE_SETTINGS`` not already set on the session, and raises the initial shuffle partition count if
    it is too low for the table. Does nothing for tables that fit in two partitions.
    """
    num_partitions = ceil(table_bytes / TABLE_BYTES_PER_PARTITION)
    if num_partitions <= 2:
        return
    for name, value in TASK_SIZE_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    if num_partitions > get_initial_partitions(spark):
        spark.conf.set(INITIAL_PARTITIONS_SETTING, num_partitions)


def get_initial_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(
        spark.conf.get(INITIAL_PARTITIONS_SETTING, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so the optimizer knows its size and no Python worker is started."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently so that small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
