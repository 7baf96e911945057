"""Load inbound CSV files into append-only bronze tables of raw strings.

Each file loads atomically, and a bad file does not block the others. Its rows and its file log entry are committed
together, and only then is it moved to the archive or the error folder. The log identifies a loaded file by its name,
arrival time and content fingerprint, so after a restart it only needs to be moved, while changed content is revalidated.
"""

import json
import logging
import posixpath
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col

from basketry.operators.csv_files import inspect_files, read_record_parts
from basketry.session import create_local_df, map_concurrently
from basketry.sources import drops as source
from basketry.sources.drops import DELIVERY_FORMAT, JOB_ERRORS, InboundFile
from basketry.sources.files import FileSystem, encode_path_component
from basketry.sources.warehouse import Warehouse, bronze_table_name

logger = logging.getLogger(__name__)

LOADED = "loaded"
FAILED = "failed"
UNREADABLE = "unreadable"
IGNORED = "ignored"

# Limits the number of file log entries held in memory at once. A larger backlog is loaded in several batches.
FILES_PER_BATCH = 5_000

FILE_LOG = "file_log"
_KEY_SCHEMA = "file_name string, dropped_at timestamp_ntz"
FILE_LOG_SCHEMA = (
    f"{_KEY_SCHEMA}, batch_no int, table_name string, status string, record_count bigint, fingerprint string, "
    "rows_loaded bigint, archive_name string, reason string, bad_lines bigint, first_bad_line bigint, "
    "table_columns array<string>"
)


class FileLogEntry(NamedTuple):
    """A row of the file log."""

    file_name: str
    dropped_at: datetime
    batch_no: int
    table_name: str | None
    status: str
    record_count: int = 0
    fingerprint: str | None = None
    rows_loaded: int = 0
    archive_name: str | None = None
    reason: str | None = None
    bad_lines: int = 0
    first_bad_line: int | None = None
    table_columns: list[str] | None = None


class _FilesChangedError(OSError):
    """Raised to abort a batch when a source file changes while it is being read."""


def load_bronze(inbound: str, warehouse: Warehouse) -> DataFrame:
    """Load every pending file in ``inbound`` and return the file log."""
    load_inbound_files(
        source.rename_hidden_files(
            warehouse.spark, list_pending_files(inbound, warehouse)
        ),
        warehouse,
    )
    return file_log(warehouse)


def file_log(warehouse: Warehouse) -> DataFrame:
    """Return one row per load attempt, sequenced by ``batch_no``, with its ``status`` and ``reason``.

    The status is 'loaded', 'ignored' (not a CSV file), 'failed' or 'unreadable'. The reason for a failure is 'no_header',
    'broken_quoting', 'too_many_fields' or 'unknown_column' (a column missing from the table's first file). An unreadable
    file has the error as its reason and is left in place for the next run.
    """
    return warehouse.bronze.read(FILE_LOG, FILE_LOG_SCHEMA)


def list_pending_files(inbound: str, warehouse: Warehouse) -> list[InboundFile]:
    """List the files in the inbound folder and those a stream has claimed but not yet archived, oldest first."""
    claimed_files = source.list_claimed_files(
        warehouse.spark, warehouse.processing_folder
    )
    return source.sort_by_arrival(
        [*claimed_files, *source.list_inbound_files(warehouse.spark, inbound)]
    )


def load_inbound_files(
    inbound_files: Sequence[InboundFile],
    warehouse: Warehouse,
    text: DataFrame | None = None,
) -> None:
    """Load and archive ``inbound_files``, given oldest first. A streaming caller passes the ``text`` it has already read."""
    fs = FileSystem(warehouse.spark, warehouse.archive_folder)
    for batch in _batches(inbound_files):
        entries = _BatchLoader(
            batch, warehouse, partial(source.read_lines, warehouse.spark, text=text)
        ).run()
        by_archive_name = defaultdict(list)
        for file, entry in entries.items():
            if entry.status in (LOADED, FAILED):
                by_archive_name[entry.archive_name or file].append((file, entry))
        map_concurrently(
            warehouse.spark,
            partial(_file_away, warehouse=warehouse, files=fs),
            by_archive_name.values(),
        )


class _BatchLoader:
    """Loads one batch of files in two passes: the first validates every line, the second parses the valid files."""

    def __init__(
        self,
        inbound_files: Sequence[InboundFile],
        warehouse: Warehouse,
        read: Callable[[Sequence[InboundFile]], DataFrame],
    ):
        self.drops = inbound_files
        self.spark = warehouse.spark
        self.store = warehouse.bronze
        self.read = read
        self.errors = {file: file.error for file in inbound_files if file.error}
        self.findings: dict[tuple, Row] = {}
        self.settled = defaultdict(list)
        self.columns = {}
        if FILE_LOG in self.store.tables():
            keys_df = create_local_df(
                self.spark, (file.key for file in inbound_files), _KEY_SCHEMA
            )
            for row in (
                self.store.read(FILE_LOG, matching=keys_df)
                .filter(col("status").isin(LOADED, IGNORED))
                .collect()
            ):
                self.settled[row.file_name, row.dropped_at].append(FileLogEntry(*row))
            loaded_df = (
                self.store.read(FILE_LOG)
                .filter(col("status") == LOADED)
                .join(keys_df, "file_name", "left_semi")
            )
            self.columns = dict(
                loaded_df.select("table_name", "table_columns").distinct().collect()
            )

    def run(self) -> dict[InboundFile, FileLogEntry]:
        self._inspect(self._readable(self.drops))
        while True:
            entries = self._judge_all()
            try:
                self._publish(
                    {
                        file: entry
                        for file, entry in entries.items()
                        if entry not in self.settled[file.key]
                    }
                )
                break
            except (*JOB_ERRORS, _FilesChangedError) as error:
                self.errors |= source.find_failed_files(
                    self.spark, self._readable(self.drops), error
                )
        for file, reason in self.errors.items():
            logger.warning("Left %s for the next run: %s", file.path, reason)
        return entries

    def _readable(self, inbound_files: Sequence[InboundFile]) -> list[InboundFile]:
        return [
            file
            for file in inbound_files
            if file.table_name is not None and file not in self.errors
        ]

    def _inspect(self, inbound_files: Sequence[InboundFile]) -> None:
        """Inspect the files. One unreadable file fails the job, so retry the rest in halves to limit wasted work."""
        if not inbound_files:
            return
        try:
            self.findings |= {
                (row.file_name, row.dropped_at): row
                for row in inspect_files(self.read(inbound_files)).collect()
            }
        except JOB_ERRORS as error:
            self.errors |= source.find_failed_files(self.spark, inbound_files, error)
            remaining = self._readable(inbound_files)
            map_concurrently(
                self.spark, self._inspect, [remaining[::2], remaining[1::2]]
            )

    def _judge_all(self) -> dict[InboundFile, FileLogEntry]:
        columns_by_table = dict(self.columns)
        entries = {}
        batch_no = len(self.store.batches())
        for file in self.drops:
            entries[file] = self._judge(
                file, batch_no, columns_by_table.get(file.table_name)
            )
            if entries[file].status == LOADED:
                columns_by_table[file.table_name] = entries[file].table_columns
        return entries

    def _judge(
        self, file: InboundFile, batch_no: int, table_columns: list[str] | None
    ) -> FileLogEntry:
        previous_entries = self.settled[file.key]
        inspection = self.findings.get(file.key)
        make_entry = partial(FileLogEntry, *file.key, batch_no, file.table_name)
        if file.table_name is None:
            return previous_entries[0] if previous_entries else make_entry(IGNORED)
        if file in self.errors:
            return make_entry(UNREADABLE, reason=self.errors[file])
        if inspection is None:
            return make_entry(FAILED, reason="no_header")
        if duplicates := [
            entry
            for entry in previous_entries
            if entry.fingerprint == inspection.fingerprint
        ]:
            return duplicates[0]
        make_entry = partial(
            make_entry,
            record_count=inspection.record_count,
            fingerprint=inspection.fingerprint,
        )
        if reason := inspection.fault:
            return make_entry(
                FAILED,
                reason=reason,
                bad_lines=inspection.bad_lines,
                first_bad_line=inspection.first_bad_line,
            )
        columns = table_columns or list(dict.fromkeys(inspection.header))
        if not set(inspection.header) <= set(columns):
            return make_entry(FAILED, reason="unknown_column")
        archive_name = file.archive_name(self._edition(file))
        return make_entry(
            LOADED,
            rows_loaded=inspection.record_count,
            archive_name=archive_name,
            table_columns=columns,
        )

    def _edition(self, file: InboundFile) -> int:
        return len(self.settled[file.key]) + 1

    def _publish(self, entries: dict[InboundFile, FileLogEntry]) -> None:
        if not entries:
            return
        files_by_table = defaultdict(list)
        for file, entry in entries.items():
            if entry.status == LOADED:
                files_by_table[bronze_table_name(file.table_name)].append(file)

        def append_to_table(table: str) -> None:
            table_files = files_by_table[table]
            inspections = [(file, self.findings[file.key]) for file in table_files]
            header_rows = (
                (*file.key, row.header_text, row.header, self._edition(file))
                for file, row in inspections
            )
            schema = (
                f"{_KEY_SCHEMA}, header_text string, header array<string>, edition int"
            )
            files_df = create_local_df(self.spark, header_rows, schema)
            columns = entries[table_files[0]].table_columns
            records_df, header_like_df = read_record_parts(
                self.read(table_files), files_df, columns, col("edition")
            )
            if batch.append(table, records_df).count() < sum(
                row.record_count for _, row in inspections
            ):
                batch.append(table, header_like_df)

        with self.store.batch() as batch:
            map_concurrently(self.spark, append_to_table, files_by_table)
            batch.append(
                FILE_LOG,
                create_local_df(self.spark, entries.values(), FILE_LOG_SCHEMA).coalesce(
                    1
                ),
            )
            if source.find_changed_files(self.spark, self._readable(self.drops)):
                raise _FilesChangedError("files changed while they were being read")


def _batches(inbound_files: Sequence[InboundFile]) -> Iterator[list[InboundFile]]:
    """Split files into batches, separating any with the same name and time since their lines are indistinguishable."""
    batch = {}
    for file in inbound_files:
        if len(batch) == FILES_PER_BATCH or file.key in batch:
            yield list(batch.values())
            batch = {}
        batch[file.key] = file
    if batch:
        yield list(batch.values())


def _file_away(
    namesakes: Sequence[tuple[InboundFile, FileLogEntry]],
    warehouse: Warehouse,
    files: FileSystem,
) -> None:
    """Archive loaded files and move failed ones to the error folder with an ``.error`` sidecar. Skip changed files."""
    for file, entry in namesakes:
        if source.find_changed_files(warehouse.spark, [file]):
            continue
        if entry.status == LOADED:
            target = f"{warehouse.archive_folder}/{encode_path_component(entry.archive_name)}"
        else:
            target = f"{warehouse.error_folder}/{file.dropped_at:{DELIVERY_FORMAT}}/{encode_path_component(file.file_name)}"
        if files.exists(target):
            target = posixpath.join(
                posixpath.dirname(target), uuid.uuid4().hex, posixpath.basename(target)
            )
        if entry.status == FAILED and not files.exists(f"{target}.error"):
            error_details = {
                name: getattr(entry, name)
                for name in ("reason", "bad_lines", "first_bad_line")
            }
            files.write_text(f"{target}.error", json.dumps(error_details))
            logger.warning("Set %s aside as %s: %s", file.path, target, error_details)
        files.move(file.path, target)
