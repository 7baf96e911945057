"""Discover CSV files in an inbound folder and read their lines.

A file directly in the inbound folder is timestamped by its modification time. A file in a delivery folder named
``yyyyMMdd_HHmmss`` (optionally with ``_`` and microseconds) takes the folder's timestamp, so file names can repeat.
A large export may be a folder of part files instead of a single file; its parts are concatenated in name order.

Senders upload with another extension, such as '.tmp', and then rename. File names are percent-decoded, so senders can
encode a name that the file system would reject.
"""

import posixpath
import re
import uuid
from collections.abc import Iterable, Sequence
from contextlib import suppress
from dataclasses import dataclass, replace
from datetime import datetime
from urllib.parse import unquote, urlparse

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    get,
    left,
    length,
    lit,
    make_dt_interval,
    monotonically_increasing_id,
    raise_error,
    regexp_replace,
    size,
    struct,
    substr,
    try_url_decode,
    unix_millis,
    when,
)

from basketry.session import create_local_df
from basketry.sources.files import (
    HIDDEN_PREFIXES,
    FileEntry,
    FileSystem,
    escape_glob,
    encode_path_component,
)

CSV_EXTENSION = ".csv"
DELIVERY_FORMAT = "%Y%m%d_%H%M%S_%f"
FILE_KEY = ["file_name", "dropped_at"]

# Exceptions raised by a failed Spark job.
JOB_ERRORS = (Py4JJavaError, PySparkException)

_DELIVERY_NAME_PATTERN = re.compile(
    r"(\d{4})(\d\d)(\d\d)_(\d\d)(\d\d)(\d\d)(?:_(\d{6}))?"
)
_READ_FAILURE_PATTERN = re.compile(
    r"\[FAILED_READ_FILE[\w.]*\] Encountered error while reading file (\S+)\. .*"
)


@dataclass(frozen=True)
class InboundFile:
    """An inbound file. ``parts`` holds its non-empty data files; ``error`` is set if listing or moving it failed."""

    file_name: str
    dropped_at: datetime
    path: str
    parts: tuple[FileEntry, ...] = ()
    error: str | None = None

    @property
    def key(self) -> tuple[str, datetime]:
        return self.file_name, self.dropped_at

    @property
    def table_name(self) -> str | None:
        """The target bronze table, or None if the file name does not end in '.csv' (case-sensitive)."""
        return (
            self.file_name.removesuffix(CSV_EXTENSION)
            if self.file_name.endswith(CSV_EXTENSION)
            else None
        )

    def archive_name(self, version: int) -> str:
        """Return the archive file name. ``version`` counts distinct contents loaded with this name and timestamp."""
        return f"{self.table_name}_{self.dropped_at:%Y%m%d_%H%M%S}{f'_{version}' if version > 1 else ''}{CSV_EXTENSION}"


def list_inbound_files(spark: SparkSession, inbound_dir: str) -> list[InboundFile]:
    """List all pending entries in the inbound folder, oldest first. Only metadata is read.

    A folder whose name is not a valid timestamp, or that cannot be listed, is treated as a regular entry.
    """
    fs = FileSystem(spark, inbound_dir)
    inbound_files = []
    for entry in fs.entries(inbound_dir, hidden=True):
        dropped_at, members = entry.modified_at, [entry]
        if entry.is_folder and (match := _DELIVERY_NAME_PATTERN.fullmatch(entry.name)):
            with suppress(ValueError, Py4JJavaError):
                dropped_at, members = datetime(
                    *map(int, match.groups("0"))
                ), fs.entries(entry.path, hidden=True)
        inbound_files.extend(
            _to_inbound_file(fs, member, member.name, dropped_at) for member in members
        )
    return sort_by_arrival(inbound_files)


def list_claimed_files(spark: SparkSession, processing_dir: str) -> list[InboundFile]:
    """List the files that :func:`claim_files` moved to ``processing_dir`` and that are still there."""
    fs = FileSystem(spark, processing_dir)
    parsed = (
        (entry, *entry.name.split("-", 2)) for entry in fs.entries(processing_dir)
    )
    return [
        _to_inbound_file(fs, entry, name, datetime.strptime(timestamp, DELIVERY_FORMAT))
        for entry, timestamp, _, name in parsed
    ]


def sort_by_arrival(drops: Iterable[InboundFile]) -> list[InboundFile]:
    return sorted(drops, key=lambda file: (file.dropped_at, file.file_name))


def is_hidden(file: InboundFile) -> bool:
    """Return whether Spark's readers would skip the file, even when given its explicit path."""
    return posixpath.basename(file.path).startswith(HIDDEN_PREFIXES)


def rename_hidden_files(
    spark: SparkSession, drops: Sequence[InboundFile]
) -> list[InboundFile]:
    """Rename the hidden CSV files to the percent-encoded form of their names."""
    hidden_files = (
        file for file in drops if file.table_name is not None and is_hidden(file)
    )
    renamed_files = {
        file: _move_file(spark, file, f"{posixpath.dirname(file.path)}/")
        for file in hidden_files
    }
    return [renamed_files.get(file, file) for file in drops]


def claim_files(
    spark: SparkSession, drops: Sequence[InboundFile], processing_dir: str
) -> list[InboundFile]:
    """Move the CSV files to unique paths in ``processing_dir``, so that their original names can be reused."""
    FileSystem(spark, processing_dir).make_folder(processing_dir)
    prefixes = {
        file: f"{processing_dir}/{file.dropped_at:{DELIVERY_FORMAT}}-{uuid.uuid4().hex[:12]}-"
        for file in drops
    }
    return [
        file if file.table_name is None else _move_file(spark, file, prefixes[file])
        for file in drops
    ]


def find_changed_files(
    spark: SparkSession, drops: Iterable[InboundFile]
) -> dict[InboundFile, str]:
    """Return the files that changed since they were listed, usually because the sender is still writing them."""
    changed_files = (
        file
        for file in drops
        if _with_part_files(FileSystem(spark, file.path), file) != file
    )
    return dict.fromkeys(changed_files, "the file changed while it was being read")


def find_failed_files(
    spark: SparkSession, drops: Sequence[InboundFile], error: Exception
) -> dict[InboundFile, str]:
    """Map each file that caused a job failure to its reason. Re-raise ``error`` if no file is responsible."""
    failed_paths = {
        urlparse(match[1]).path for match in _READ_FAILURE_PATTERN.finditer(str(error))
    }
    root_cause = [str(error), *re.findall("Caused by: (.*)", str(error))][-1]
    read_failures = {
        file: root_cause
        for file in drops
        if any(urlparse(part.uri).path in failed_paths for part in file.parts)
    }
    if not (failures := find_changed_files(spark, drops) | read_failures):
        raise error
    return failures


def route_files(spark: SparkSession, inbound_dir: str) -> DataFrame:
    """Return each pending file with its size and target table, which is null for non-CSV files.

    Only file metadata is scanned, so this scales to any backlog. Spark omits empty and hidden files.
    """
    root = FileSystem(spark, inbound_dir).qualified(inbound_dir)
    files_df = spark.read.load(
        escape_glob(inbound_dir), "binaryFile", recursiveFileLookup=True
    )
    path_parts = F.split(substr("path", lit(len(root) + 2)), "/")
    timestamp_str = regexp_replace(
        path_parts[0], f"^{_DELIVERY_NAME_PATTERN.pattern}$", "$1-$2-$3 $4:$5:$6.$7"
    )
    delivered_at = when(
        (size(path_parts) > 1) & (timestamp_str != path_parts[0]),
        timestamp_str.try_cast("timestamp_ntz"),
    )
    since_epoch = make_dt_interval(
        secs=unix_millis("modificationTime").cast("decimal(18)") / 1000
    )
    encoded_name = get(path_parts, delivered_at.isNotNull().cast("int"))
    decoded_name = coalesce(
        try_url_decode(F.replace(encoded_name, lit("+"), lit("%2B"))), encoded_name
    )
    dropped_at = coalesce(
        delivered_at, lit("1970-01-01").cast("timestamp_ntz") + since_epoch
    )
    file_name = col("file_name")
    table_name = when(
        file_name.endswith(CSV_EXTENSION),
        left(file_name, length(file_name) - len(CSV_EXTENSION)),
    )
    sizes_df = files_df.groupBy(
        decoded_name.alias("file_name"), dropped_at.alias("dropped_at")
    ).agg(F.sum("length").alias("size"))
    return sizes_df.select(
        *FILE_KEY, table_name.alias("table_name"), col("size").alias("byte_count")
    )


def add_split_metadata(text: DataFrame) -> DataFrame:
    """Select ``uri, split_start, line_text`` from a batch or streaming read of Spark's text source."""
    return text.select(
        "_metadata.file_path", "_metadata.file_block_start", "value"
    ).toDF("uri", "split_start", "line_text")


def add_line_positions(lines_df: DataFrame) -> DataFrame:
    """Add ``position``, which is consecutive within a split. Its starting value may differ between evaluations."""
    return lines_df.withColumn("position", monotonically_increasing_id())


def read_lines(
    spark: SparkSession, drops: Sequence[InboundFile], text: DataFrame | None = None
) -> DataFrame:
    """Read the files in parallel splits, returning ``file_name, dropped_at, split, position, line_text``.

    Sorting by ``split`` restores a file's read order. If a stream has already read these files, possibly with others,
    pass its :func:`add_line_positions` output as ``text``.
    """
    parts_df = create_local_df(
        spark,
        [
            (*file.key, part_no, part.uri)
            for file in drops
            for part_no, part in enumerate(file.parts)
        ],
        "file_name string, dropped_at timestamp_ntz, part_no int, uri string",
    )
    if text is None:
        paths = [escape_glob(part.path) for file in drops for part in file.parts]
        text = add_line_positions(add_split_metadata(spark.read.text(paths)))
    else:
        text = text.filter(
            col("uri").isin([part.uri for file in drops for part in file.parts])
        )
    file_name = coalesce(
        "file_name", raise_error(concat(lit("text of no known drop: "), "uri"))
    )
    split = struct("part_no", "split_start")
    return text.join(parts_df, "uri", "left").select(
        file_name.alias("file_name"),
        "dropped_at",
        split.alias("split"),
        "position",
        "line_text",
    )


def _to_inbound_file(
    files: FileSystem, entry: FileEntry, encoded_name: str, dropped_at: datetime
) -> InboundFile:
    file = InboundFile(
        unquote(encoded_name), dropped_at, entry.path, (entry,) if entry.size else ()
    )
    return _with_part_files(files, file) if entry.is_folder else file


def _with_part_files(files: FileSystem, file: InboundFile) -> InboundFile:
    try:
        return replace(
            file,
            parts=tuple(
                part
                for part in files.entries(file.path)
                if part.size and not part.is_folder
            ),
        )
    except Py4JJavaError as error:
        return replace(file, parts=(), error=error.java_exception.toString())


def _move_file(spark: SparkSession, file: InboundFile, prefix: str) -> InboundFile:
    fs = FileSystem(spark, file.path)
    target = prefix + encode_path_component(file.file_name)
    try:
        fs.move(file.path, target)
    except (FileExistsError, Py4JJavaError):
        return replace(file, error=f"the file could not be moved to {target}")
    return _with_part_files(fs, replace(file, path=target))
