"""Deduplicate boilerplate lines shared by many documents, such as menus, footers and licence notices.

Lines are reduced to 128-bit hashes and globally sorted by hash, document and position. Lines with the same hash form a
contiguous run, and the run's first document keeps them. Range partitioning on all three columns avoids skew: a line
found in a third of the corpus is spread over a third of the tasks. Results are joined back as compact bitmaps rather
than as text.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    desc,
    flatten,
    get,
    isnotnull,
    isnull,
    lit,
    sequence,
    shiftright,
    size,
    sort_array,
    spark_partition_id,
    split,
    transform,
    when,
)
from xxhash import xxh3_128_digest

from basketry.llm.expressions import let
from basketry.llm.frames import (
    ROW_KEY,
    Columns,
    join_doc_results,
    select_keyed_texts,
    map_batches,
    slice_batches,
    text_column,
)
from basketry.operators.skew import join_salted_by_column
from basketry.sources.scratch import materialize

_ASCII_WHITESPACE = " \t\n\v\f\r"
_LINE_LOCATION_SCHEMA = "doc_id long, text_hash long, line_no int"


def sort_line_keys(docs: DataFrame, min_length: int = 40) -> DataFrame:
    """Return ``key, doc_id, text_hash, line_no`` for lines that meet ``min_length``, in balanced, sorted partitions."""
    hash_lines = partial(_hash_lines, min_length=min_length)
    hashed = map_batches(
        select_keyed_texts(docs).dropna(),
        hash_lines,
        f"key binary, {_LINE_LOCATION_SCHEMA}",
    )
    # Materialize because range partitioning needs a separate sampling pass. The split column is a tiebreaker that
    # allows a partition boundary between duplicate rows.
    lines = materialize(hashed.withColumn("split", spark_partition_id()))
    sort_cols = [col("key"), desc("doc_id"), col("line_no")]
    return (
        lines.repartitionByRange(*sort_cols, "split")
        .drop("split")
        .sortWithinPartitions(*sort_cols)
    )


def build_keep_bitmaps(
    docs: DataFrame, min_length: int = 40, min_docs: int = 5
) -> DataFrame:
    """Return ``doc_id, text_hash, keep`` for each document with at least one line to drop.

    A line's key is the line with ASCII whitespace trimmed and A-Z lowercased. If a key has at least ``min_length`` code
    points and appears in at least ``min_docs`` documents, only the document with the largest id keeps it, including
    any repeats within that document. ``keep`` is a run-length encoded bitmap: it starts in the keep state and lists
    the zero-based line numbers at which it toggles between keep and drop.

    Rows with the same id count as one document. Rows with a null id or text are ignored and have no lines dropped.
    """
    sorted_lines = sort_line_keys(docs, min_length)
    find_duplicates = partial(_find_duplicate_lines, min_docs=min_docs)
    candidates = materialize(
        map_batches(
            sorted_lines,
            find_duplicates,
            f"open_key binary, {_LINE_LOCATION_SCHEMA}, is_witness boolean",
        )
    )

    boundary_lines = candidates.filter(isnotnull("open_key"))
    witnesses = candidates.filter("is_witness")
    key_docs = witnesses.select("open_key", "doc_id").distinct()
    key_stats = key_docs.groupBy("open_key").agg(
        F.max("doc_id").alias("first"), count("*").alias("n_docs")
    )
    frequent_lines = join_salted_by_column(
        boundary_lines,
        key_stats.filter(col("n_docs") >= min_docs),
        "open_key",
        "doc_id",
    )
    boundary_duplicates = frequent_lines.filter(col("doc_id") != col("first")).select(
        candidates.columns
    )
    dropped_lines = candidates.filter(isnull("open_key")).union(boundary_duplicates)

    next_line_nos = transform("lines", lambda line_no: line_no + 1)
    toggles = sort_array(
        concat(
            array_except("lines", next_line_nos), array_except(next_line_nos, "lines")
        )
    )
    dropped_by_doc = dropped_lines.groupBy(*ROW_KEY).agg(
        collect_set("line_no").alias("lines")
    )
    return materialize(dropped_by_doc.select(*ROW_KEY, toggles.alias("keep")))


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Remove dropped lines from ``text``, and add the original ``n_lines``, ``n_dropped`` and the ``keep`` bitmap.

    Every row is retained, even if all of its lines are dropped. A null or empty text counts as one empty line and is
    left unchanged.
    """
    keep = col("keep")
    lines = split(coalesce(text_column(), lit("")), "\n")

    def join_kept_lines(all_lines: Column) -> Column:
        def slice_run(run_index: Column) -> Column:
            start = coalesce(get(keep, 2 * run_index - 1), lit(0))
            return F.slice(
                all_lines,
                start + 1,
                coalesce(get(keep, 2 * run_index), size(all_lines)) - start,
            )

        return array_join(
            flatten(transform(sequence(lit(0), shiftright(size(keep), 1)), slice_run)),
            "\n",
        )

    docs_with_bitmaps = join_doc_results(docs, bitmaps).withColumn(
        "keep", coalesce(keep, array())
    )
    return docs_with_bitmaps.withColumns(
        {
            "text": when(size(keep) == 0, text_column()).otherwise(
                let(lines, join_kept_lines)
            ),
            "n_lines": size(lines).cast("long"),
            "n_dropped": aggregate(keep, lit(0), lambda acc, toggle: toggle - acc).cast(
                "long"
            ),
        }
    )


def _hash_lines(
    batches: Iterator[pa.RecordBatch], min_length: int
) -> Iterator[Columns]:
    for chunk in slice_batches(batches, max_bytes=2**22):
        lines = pc.split_pattern(chunk["text"], "\n")
        keys = pc.ascii_lower(pc.ascii_trim(lines.flatten(), _ASCII_WHITESPACE))
        line_indices = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_length)
        row_indices = pc.list_parent_indices(lines).to_numpy()[line_indices]
        hashes = list(
            map(
                xxh3_128_digest,
                keys.take(line_indices)
                .cast(pa.binary())
                .to_numpy(zero_copy_only=False),
            )
        )
        yield hashes, chunk["doc_id"].take(row_indices), chunk["text_hash"].take(
            row_indices
        ), line_indices - lines.offsets.to_numpy()[row_indices]


def _find_duplicate_lines(
    batches: Iterator[pa.RecordBatch], min_docs: int
) -> Iterator[Columns]:
    """Yield confirmed duplicate lines with a null key, and unresolved lines at batch boundaries with their key.

    The first and last run of a batch may continue in another batch, so they are resolved in a later aggregation. That
    step only needs the rows flagged ``is_witness``: one line from each of the run's first ``min_docs`` documents.
    """
    for batch in filter(len, batches):
        keys = batch["key"]
        doc_ids = batch["doc_id"].to_numpy()
        is_run_start = np.r_[
            True, pc.not_equal(keys[1:], keys[:-1]).to_numpy(zero_copy_only=False)
        ]
        run_ids = np.cumsum(is_run_start) - 1
        is_doc_start = is_run_start | np.r_[True, doc_ids[1:] != doc_ids[:-1]]
        doc_no = np.cumsum(is_doc_start)
        n_docs = np.bincount(run_ids[is_doc_start])
        is_boundary_run = (run_ids == 0) | (run_ids == run_ids[-1])
        is_duplicate = (n_docs[run_ids] >= min_docs) & (
            doc_ids != doc_ids[is_run_start][run_ids]
        )
        is_witness = pa.array(
            is_boundary_run
            & is_doc_start
            & (doc_no - doc_no[is_run_start][run_ids] < min_docs)
        )
        flagged = batch.set_column(
            0, "key", pc.if_else(is_boundary_run, keys, None)
        ).append_column("is_witness", is_witness)
        yield flagged.filter(is_boundary_run | is_duplicate).columns
