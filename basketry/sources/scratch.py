"""Scratch storage in the cluster's shared checkpoint directory.

Intermediate results are written there as Parquet rather than cached on executors. This tolerates executor loss,
truncates the lineage of iterative jobs, and gives the optimizer accurate sizes for choosing a join strategy.
"""

import io
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession

from basketry.sources.files import FileSystem, TemporaryFolder, escape_glob

CHECKPOINT_SETTING = "spark.checkpoint.dir"
OPEN_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

_application_folders: dict[tuple[str, str], TemporaryFolder] = {}
_application_folders_lock = threading.Lock()
_scoped_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scoped_folder", default=None
)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that is cleaned up when the enclosing :func:`scratch_scope`, or the application, ends."""
    folder = _scoped_folder.get() or _get_application_folder(spark)
    return f"{folder.path}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit, so that it does not accumulate in a long-running stream."""
    folder = TemporaryFolder(spark, _get_application_folder(spark).path)
    token = _scoped_folder.set(folder)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        folder.remove()


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to scratch storage and return a DataFrame that reads them back, in session ``spark`` if given."""
    spark = spark or rows.sparkSession
    path = scratch_path(spark, "table")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(escape_glob(path))


def materialize_partitions(
    rows: DataFrame, partition_id: Column, num_partitions: int
) -> list[DataFrame]:
    """Materialize ``rows`` into a small number of partitions and return one DataFrame per partition.

    ``partition_id`` must assign each row an integer in ``range(num_partitions)``.
    """
    spark = rows.sparkSession
    partitioned_df = rows.withColumn("_part", partition_id)
    path = scratch_path(spark, "parts")
    original_max_writers = spark.conf.get(OPEN_WRITERS_SETTING)
    # Spark sorts each task's rows by partition unless the concurrent writer limit exceeds the partition count.
    spark.conf.set(OPEN_WRITERS_SETTING, num_partitions + 1)
    try:
        partitioned_df.write.partitionBy("_part").parquet(path)
    finally:
        spark.conf.set(OPEN_WRITERS_SETTING, original_max_writers)
    stored_df = spark.read.schema(partitioned_df.schema).parquet(escape_glob(path))
    return [
        stored_df.filter(stored_df["_part"] == index).drop("_part")
        for index in range(num_partitions)
    ]


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete the intermediate scratch tables it created."""
    path = scratch_path(spark, "table")
    with scratch_scope(spark):
        df = build_df()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(escape_glob(path))


@cache
def ship_package(context: SparkContext) -> None:
    """Distribute this package to the executors, once per application, so that it need not be installed there."""
    spark = SparkSession.active()
    package_dir = Path(__file__).parents[1]
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as zip_file:
        for module_path in package_dir.rglob("*.py"):
            zip_file.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    path = f"{_get_application_folder(spark).path}/{package_dir.name}-{uuid.uuid4().hex}.zip"
    FileSystem(spark, path).write_bytes(path, zip_buffer.getvalue())
    context.addPyFile(path)


def _get_application_folder(spark: SparkSession) -> TemporaryFolder:
    with _application_folders_lock:
        checkpoint_dir = _get_checkpoint_dir(spark)
        key = (spark.sparkContext.applicationId, checkpoint_dir)
        if key not in _application_folders:
            _application_folders[key] = TemporaryFolder(spark, checkpoint_dir)
        return _application_folders[key]


def _get_checkpoint_dir(spark: SparkSession) -> str:
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if context.master != "local" and not context.master.startswith("local["):
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="basketry-"))
    return context.getCheckpointDir()
