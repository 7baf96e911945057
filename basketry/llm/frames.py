"""How the operators run NumPy code in tasks, and how they put what they found back on the documents."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, col, inline, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from basketry.sources.scratch import ship_package

# Findings are tied to a text as well as to its id, so that rows with a null or repeated id still get their own.
ROW_KEY = ["doc_id", "text_hash"]

# Tasks work on so much text at a time, or on one longer text. Their arrays take a few dozen times as much memory.
MAX_SLICE_BYTES = 2**19
MAX_SLICE_ROWS = 2048

Columns = Sequence[Sequence]


def text_column() -> Column:
    return col("text").cast("string")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash, text``."""
    return docs.select(
        col("doc_id").cast("long"), xxhash64(text_column()), text_column()
    ).toDF(*ROW_KEY, "text")


def join_doc_results(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """``docs`` with the other columns of ``findings``, which has at most one row per ``ROW_KEY``; null without one.

    Texts are hashed ahead of the join, so they are shuffled only if the caller goes on to use them.
    """
    added = findings.drop(*ROW_KEY).columns
    own_hash = f"hash_{uuid.uuid4().hex}"
    hashed = docs.drop(*added).withColumn(own_hash, xxhash64(text_column()))
    same_id = col("doc.doc_id").eqNullSafe(col("found.doc_id"))
    same_text = col(own_hash) == col("found.text_hash")
    joined = hashed.alias("doc").join(
        findings.alias("found"), same_id & same_text, "left"
    )
    return joined.select("doc.*", *added).drop(own_hash)


def with_text_columns(
    docs: DataFrame,
    compute: Callable[[pa.Array], Columns],
    schema: str,
    max_rows: int = MAX_SLICE_ROWS,
) -> DataFrame:
    """``docs`` with the columns of ``schema``, computed from slices of the texts. Only the text leaves the JVM."""
    struct, arrow = _prepare_schemas(docs, schema)

    @arrow_udf(struct)
    def from_text(texts: pa.Array) -> pa.Array:
        parts = slice_batches([pa.record_batch({"text": texts})], max_rows=max_rows)
        return pa.concat_arrays(
            [
                _to_record_batch(compute(part["text"]), arrow).to_struct_array()
                for part in parts
            ]
        )

    others = (
        "`{}`".format(name.replace("`", "``"))
        for name in docs.drop(*struct.names).columns
    )
    # A generator keeps a later filter on these columns from being pushed down as a second call of the function.
    return docs.select(*others, inline(array(from_text(text_column()))))


def map_batches(
    rows: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``compute`` on the batches of each partition. It yields lists of columns in the order of ``schema``."""
    struct, arrow = _prepare_schemas(rows, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from (_to_record_batch(columns, arrow) for columns in compute(batches))
        # A worker outlives its task, and what it keeps is missing from the executor in later steps.
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(run, struct)


def map_groups(
    rows: DataFrame,
    key: Sequence[str],
    compute: Callable[[pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Run ``compute`` on each group, whose size the caller has bounded. It returns the columns of ``schema``."""
    struct, arrow = _prepare_schemas(rows, schema)
    return rows.groupBy(*key).applyInArrow(
        lambda group: pa.table(_to_record_batch(compute(group), arrow)), struct
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int = MAX_SLICE_BYTES,
    max_rows: int = MAX_SLICE_ROWS,
) -> Iterator[pa.RecordBatch]:
    """All rows, in order, in slices whose ``text`` has at most ``max_bytes``. A longer text is a slice by itself."""
    for batch in batches:
        bounds = np.r_[
            0,
            np.cumsum(
                pc.binary_length(batch["text"]).fill_null(0).to_numpy(), dtype=np.int64
            ),
        ]
        start = 0
        while start < len(batch):
            fitting = (
                int(np.searchsorted(bounds, bounds[start] + max_bytes, "right"))
                - 1
                - start
            )
            count = min(max(fitting, 1), max_rows)
            yield batch.slice(start, count)
            start += count


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """The bytes of each text; none for a null."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def _prepare_schemas(rows: DataFrame, schema: str) -> tuple[StructType, pa.Schema]:
    ship_package(rows.sparkSession.sparkContext)
    struct = StructType.fromDDL(schema)
    return struct, to_arrow_schema(struct)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(list(columns), schema=schema)
