"""Ready-to-run reports and jobs. Each takes a SparkSession and a data directory and returns a DataFrame.

Jobs that write tables use scratch space, or ``store_dir`` if given, where a later run resumes or overwrites them.
Queries expressible in plain SQL have a DuckDB reference in ``sql/<name>.sql``, and the tests compare the two results.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from basketry.plans.gold import publish_tables
from basketry.sources.scratch import scratch_path
from basketry.sources.store import Store


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in this package's modules, keyed by name."""
    modules = (
        import_module(f"{__package__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_reference_sql(name: str) -> str:
    """Return a query's DuckDB reference SQL, which reads from views named after the Parquet tables."""
    sql_dir = files(__package__) / "sql"
    shared_sql, query_sql = (
        (sql_dir / f"{stem}.sql").read_text(encoding="utf-8")
        for stem in ("shared_views", name)
    )
    return f"{shared_sql}SELECT * FROM (\n{query_sql})"


def open_store(spark: SparkSession, store_dir: str | None) -> Store:
    """Open the store in ``store_dir``, or by default an empty temporary store scoped to the application."""
    return Store(spark, store_dir or scratch_path(spark, "store"))


def publish_and_read(table: str, df: DataFrame, store_dir: str | None) -> DataFrame:
    """Overwrite ``table`` with ``df``, validating its key if it has a key check, and read it back."""
    store = open_store(df.sparkSession, store_dir)
    publish_tables({table: df}, store)
    return store.read(table)
