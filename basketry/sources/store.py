"""Parquet tables with atomic multi-table commits, so that a failed or retried job leaves no partial state.

Every write goes to a new folder, ``<root>/<table>/<random name>``, and becomes visible once a manifest that lists it
is committed to ``<root>/_manifests``. Files are never overwritten or deleted, so active readers keep their snapshot;
:meth:`Store.unused_folders` lists what a retention job may delete. A store supports only one writer at a time.
"""

import functools
import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit
from pyspark.sql.types import IntegralType, StructType

from basketry.session import create_local_df
from basketry.sources.files import FileSystem, escape_glob, encode_path_component
from basketry.sources.scratch import materialize

# Each append or upsert adds a folder (a *segment*) to its table. Above this limit, compaction keeps reads cheap.
MAX_SEGMENTS = 32

# Lookups in tables of at least this size first compute key ranges, so that the scan can skip data outside them.
MIN_PRUNED_BYTES = 2**24
MAX_KEY_RANGES = 64


class Store:
    """A snapshot of the tables under ``root``, taken when opened and updated by commits made through this instance."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._files = FileSystem(spark, root)
        manifests = self._files.names(f"{self.root}/_manifests")
        self._batches = {
            name.removesuffix(".json").partition("-")[2] for name in manifests
        }
        latest_manifest = (
            self._files.read_text(f"{self.root}/_manifests/{manifests[-1]}")
            if manifests
            else "{}"
        )
        self._tables: dict[str, dict] = json.loads(latest_manifest)

    def tables(self) -> list[str]:
        return sorted(self._tables)

    def batches(self) -> list[str]:
        """Return the names of the committed batches."""
        return sorted(map(unquote, self._batches))

    def has_batch(self, name: str) -> bool:
        """Return whether the named batch has been committed. Jobs use this to make replays idempotent."""
        return encode_path_component(name) in self._batches

    def read(
        self,
        table: str,
        schema: StructType | str | None = None,
        matching: DataFrame | None = None,
    ) -> DataFrame:
        """Read the current rows of a table. A missing table is returned as empty if ``schema`` is given.

        If ``matching`` is given, the table is semi-joined with it on all of its columns. The keys are materialized
        first, so that Spark knows their size and can avoid shuffling the table if they are few. If the table is
        clustered by the first key column (see :func:`cluster_by_key`), only the Parquet pages near the keys are read.
        """
        if table not in self._tables:
            if schema is None:
                raise LookupError(f"no table {table!r} in {self.root}")
            return create_local_df(self.spark, [], schema)
        if matching is None:
            return self._current_rows(self._tables[table])
        keys_df = matching if matching.isLocal() else materialize(matching.distinct())
        range_predicate = (
            _build_key_range_predicate(keys_df)
            if sum(self.sizes(table)) >= MIN_PRUNED_BYTES
            else "true"
        )
        return self._current_rows(self._tables[table], keys_df, range_predicate)

    @contextmanager
    def batch(self, name: str | None = None) -> Iterator["Batch"]:
        """Stage writes and commit them atomically when the block exits. If it raises, nothing is committed."""
        name = name or uuid.uuid4().hex
        if self.has_batch(name):
            raise ValueError(f"batch {name!r} is already published in {self.root}")
        batch = Batch(self)
        yield batch
        manifest_prefix = f"{self.root}/_manifests/{len(self._batches):012d}"
        if self._files.any_match(f"{escape_glob(manifest_prefix)}-*"):
            raise RuntimeError(
                f"another job has published to {self.root} since it was opened"
            )
        self._files.write_text(
            f"{manifest_prefix}-{encode_path_component(name)}.json",
            json.dumps(batch.tables, indent=1),
        )
        self._batches.add(encode_path_component(name))
        self._tables = batch.tables

    def folders(self, table: str) -> list[str]:
        """Return a table's Parquet folders. Any Parquet reader can read them directly, unless the table has upserts."""
        return [
            f"{self.root}/{segment['rows']}"
            for segment in self._tables[table]["segments"]
        ]

    def sizes(self, table: str) -> list[int]:
        """Return the size in bytes of each of a table's :meth:`folders`, oldest first."""
        return [self._files.size(folder) for folder in self.folders(table)]

    def unused_folders(self) -> list[str]:
        """List unreferenced folders left by superseded versions and failed writes. Call only while no job is writing."""
        referenced = {
            folder
            for metadata in self._tables.values()
            for segment in metadata["segments"]
            for folder in segment.values()
        }
        all_folders = (
            f"{encode_path_component(table)}/{entry.name}"
            for table in self._tables
            for entry in self._files.entries(
                f"{self.root}/{encode_path_component(table)}"
            )
        )
        return [
            f"{self.root}/{folder}"
            for folder in all_folders
            if folder not in referenced
        ]

    def _scan(self, schema: StructType, folders: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *(escape_glob(f"{self.root}/{folder}") for folder in folders)
        )

    def _current_rows(
        self,
        metadata: dict,
        matching: DataFrame | None = None,
        range_predicate: str = "true",
    ) -> DataFrame:
        """Merge the segments on read, excluding rows whose key is replaced by a later segment."""
        schema = StructType.fromJson(metadata["schema"])
        segments = metadata["segments"]
        key = metadata["key"]

        def filter_by_keys(rows: DataFrame) -> DataFrame:
            if matching is None or not set(matching.columns) <= set(rows.columns):
                return rows
            return rows.filter(range_predicate).join(
                matching, matching.columns, "left_semi"
            )

        def scan_segments(
            folder_type: str, read_schema: StructType, start: int
        ) -> DataFrame:
            segment_dfs = (
                self._scan(read_schema, [segment[folder_type]]).withColumn(
                    "_segment", lit(index)
                )
                for index, segment in enumerate(segments[start:], start)
                if folder_type in segment
            )
            return functools.reduce(DataFrame.union, segment_dfs)

        if not any("replaces" in segment for segment in segments[1:]):
            return filter_by_keys(
                self._scan(schema, [segment["rows"] for segment in segments])
            ).to(schema)
        data_df = filter_by_keys(scan_segments("rows", schema, 0))
        deletes_df = filter_by_keys(
            scan_segments("replaces", StructType([schema[name] for name in key]), 1)
        )
        is_superseded = [
            *(data_df[name] == deletes_df[name] for name in key),
            data_df["_segment"] < deletes_df["_segment"],
        ]
        return data_df.join(deletes_df, is_superseded, "left_anti").to(schema)


class Batch:
    """The staged writes of a :meth:`Store.batch`. Each write returns its rows, read back for validation or reuse."""

    def __init__(self, store: Store):
        self._store = store
        self.tables = dict(store._tables)

    def replace(self, table: str, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows``. If the write fails, the table is unchanged."""
        segment = {"rows": self._write(table, rows)}
        self.drop(table)
        return self._add(table, rows.schema, segment)

    def drop(self, table: str) -> None:
        """Drop the table if it exists, without deleting its files."""
        self.tables.pop(table, None)

    def append(self, table: str, rows: DataFrame, key: Sequence[str] = ()) -> DataFrame:
        """Append ``rows``, creating the table if needed. If ``key`` is given, cluster by it to speed up lookups."""
        return self._add(
            table, rows.schema, {"rows": self._write(table, rows, key)}, key
        )

    def upsert(
        self,
        table: str,
        rows: DataFrame,
        key: Sequence[str],
        replacing: DataFrame | None = None,
    ) -> DataFrame:
        """Insert ``rows``, replacing existing rows with the same keys, or with the keys in ``replacing`` if given."""
        folder = self._write(table, rows, key)
        segment = {"rows": folder}
        if table in self.tables:
            segment["replaces"] = (
                folder if replacing is None else self._write_keys(table, replacing, key)
            )
        return self._add(table, rows.schema, segment, key)

    def _write(self, table: str, rows: DataFrame, key: Sequence[str] = ()) -> str:
        folder = f"{encode_path_component(table)}/{uuid.uuid4().hex}"
        # The row hash acts as a salt, so that a hot key can span several range partitions.
        output_df = cluster_by_key(rows, *key, F.hash(*rows.columns)) if key else rows
        output_df.write.parquet(f"{self._store.root}/{folder}")
        return folder

    def _write_keys(self, table: str, rows: DataFrame, key: Sequence[str]) -> str:
        return self._write(
            table, rows.select(*key).distinct().sortWithinPartitions(*key)
        )

    def _add(
        self, table: str, schema: StructType, segment: dict, key: Sequence[str] = ()
    ) -> DataFrame:
        schema = schema.toNullable()
        metadata = self.tables.get(
            table, {"schema": schema.jsonValue(), "key": [], "segments": []}
        )
        if (
            StructType.fromJson(metadata["schema"]).simpleString()
            != schema.simpleString()
        ):
            raise ValueError(
                f"rows of {schema.simpleString()} do not fit table {table!r}"
            )
        self.tables[table] = {
            **metadata,
            "key": list(key) or metadata["key"],
            "segments": [*metadata["segments"], segment],
        }
        if len(metadata["segments"]) >= MAX_SEGMENTS:
            self._fold(table, schema)
        return self._store._scan(schema, [segment["rows"]])

    def _fold(self, table: str, schema: StructType) -> None:
        """Compact the newest segments into one.

        To limit write amplification, an older segment is included only if it is no larger than the newer ones combined.
        """
        store, metadata = self._store, self.tables[table]
        sizes = [
            store._files.size(f"{store.root}/{segment['rows']}")
            for segment in metadata["segments"]
        ]
        start = len(sizes) - 2
        while start > 0 and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        older_segments = metadata["segments"][:start]
        newer_segments = metadata["segments"][start:]
        compacted = {
            "rows": self._write(
                table,
                store._current_rows({**metadata, "segments": newer_segments}),
                metadata["key"],
            )
        }
        replaced_key_folders = [
            segment["replaces"] for segment in newer_segments if "replaces" in segment
        ]
        if older_segments and replaced_key_folders:
            compacted["replaces"] = self._write_keys(
                table, store._scan(schema, replaced_key_folders), metadata["key"]
            )
        self.tables[table] = {**metadata, "segments": [*older_segments, compacted]}


def cluster_by_key(rows: DataFrame, *key: Column | str) -> DataFrame:
    """Range-partition and sort by ``key``, so that each output file holds one key range and lookups can skip the rest.

    A hot value in the first column is split across partitions by the remaining columns.
    """
    return rows.repartitionByRange(*key).sortWithinPartitions(*key)


def _build_key_range_predicate(keys_df: DataFrame) -> str:
    """Build a SQL predicate of at most ``MAX_KEY_RANGES`` ranges covering the first column's values, if integral."""
    key_col = keys_df.columns[0]
    if not isinstance(keys_df.schema[key_col].dataType, IntegralType):
        return "true"
    min_key, max_key = keys_df.agg(F.min(key_col), F.max(key_col)).first()
    if min_key is None:
        return "false"
    bucket = floor(
        (col(key_col) - float(min_key))
        * ((MAX_KEY_RANGES - 1) / max(max_key - min_key, 1))
    )
    ranges = (
        keys_df.dropna(subset=key_col)
        .groupBy(bucket)
        .agg(F.min(key_col), F.max(key_col))
        .collect()
    )
    return " OR ".join(
        f"`{key_col}` >= {low} AND `{key_col}` <= {high}" for _, low, high in ranges
    )
