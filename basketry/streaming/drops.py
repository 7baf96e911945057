"""Ingest inbound CSV files as they arrive."""

import time

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from basketry.plans.bronze import load_inbound_files, list_pending_files
from basketry.sources.drops import (
    JOB_ERRORS,
    claim_files,
    add_split_metadata,
    add_line_positions,
)
from basketry.sources.scratch import materialize, scratch_scope
from basketry.sources.tables import create_file_stream_reader, require_no_wildcards
from basketry.sources.warehouse import Warehouse
from basketry.streaming.runner import start_writer


def stream_inbound_files(inbound_dir: str, warehouse: Warehouse) -> StreamingQuery:
    """Stream the pending files into their bronze tables, and return the query after it terminates.

    A file stream never reads a path twice, but senders reuse the same names every day, so each file is first moved to
    a unique path. The stream reads raw text lines, because every file has its own schema and is validated as a whole,
    using the same rules as the batch load.
    """
    spark = warehouse.spark
    processing_dir = require_no_wildcards(warehouse.processing_folder)
    pending_files = claim_files(
        spark, list_pending_files(inbound_dir, warehouse), processing_dir
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with scratch_scope(spark):
            try:
                text_df = materialize(add_line_positions(batch_df), spark)
            except JOB_ERRORS:
                # One unreadable file would block the stream permanently, so leave the files pending instead.
                return
            # A micro-batch replayed after a restart is empty, since its files were already moved out or reclaimed.
            if not text_df.isEmpty():
                load_inbound_files(pending_files, warehouse, text_df)
                pending_files.clear()

    reader = create_file_stream_reader(spark).options(
        ignoreMissingFiles=True, recursiveFileLookup=True
    )
    lines_df = add_split_metadata(reader.text(processing_dir))
    query = start_writer(
        lines_df.writeStream.foreachBatch(process_batch),
        f"{warehouse.bronze.root}/_stream",
        None,
    )
    query.awaitTermination()
    # If the stream read no lines, the files are empty or unreadable. The batch load determines which, file by file.
    load_inbound_files(pending_files, warehouse)
    return query


def poll_inbound_files(
    inbound_dir: str, warehouse: Warehouse, interval_seconds: float
) -> None:
    """Poll for new files and load them until interrupted, sleeping ``interval_seconds`` after each pass."""
    while True:
        stream_inbound_files(inbound_dir, warehouse)
        time.sleep(interval_seconds)
