"""Exact token statistics from a histogram of document lengths.

The corpus is tokenized once and aggregated to a document count per length. A corpus of T tokens has at most about
sqrt(2 T) distinct lengths, so the histogram is small. Its suffix sums give totals, quantiles and the number of tokens
kept under any context limit.
"""

from collections.abc import Iterator, Sequence
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    floor,
    greatest,
    lag,
    lit,
    when,
)

from basketry.llm.encoding import ENCODING_SLICE_BYTES, broadcast_encoder
from basketry.llm.frames import Columns, map_batches, slice_batches, text_column
from basketry.sources.scratch import materialize

_LENGTHS_PER_BAND = 4096


def compute_length_histogram(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return one row per distinct document length ``n_tokens``, with these columns:

    - ``n_docs``: the number of documents of this length.
    - ``next_length``: the next larger length in the corpus, or null.
    - ``docs_longer``, ``tokens_longer``: the number of longer documents and their total token count.
    - ``total_docs``, ``total_tokens``: corpus totals.
    - ``quantile``: the fraction of documents of this length or shorter.
    - ``truncated_tokens``: the number of tokens kept if every document is truncated to this length.

    The full text of every row is counted regardless of its id, including duplicates. Null or empty text has length 0.
    Empty input returns no rows.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def count_lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches, ENCODING_SLICE_BYTES):
            yield np.unique(
                [len(ids) for ids in get_encoder().encode(batch["text"])],
                return_counts=True,
            )

    counts = map_batches(
        docs.select(text_column().alias("text")),
        count_lengths,
        "n_tokens long, n_docs long",
    )
    histogram = _with_suffix_sums(
        materialize(counts.groupBy("n_tokens").agg(F.sum("n_docs").alias("n_docs")))
    )
    return histogram.select(
        "*",
        ((col("total_docs") - col("docs_longer")) / col("total_docs")).alias(
            "quantile"
        ),
        _tokens_kept_at_limit(col("n_tokens")).alias("truncated_tokens"),
    )


def compute_length_quantiles(
    histogram: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """Return ``share, n_tokens``: the nearest-rank quantile of document length for each probability in [0, 1]."""
    decimal_probs = array(
        *(lit(Decimal(str(p))).cast("decimal(13, 12)") for p in probabilities)
    )
    rank = greatest(ceil(col("share") * col("total_docs")), lit(1))
    cumulative_docs = col("total_docs") - col("docs_longer")
    return (
        histogram.withColumn("share", explode(decimal_probs))
        .filter(rank.between(cumulative_docs - col("n_docs") + 1, cumulative_docs))
        .select(col("share").cast("double"), "n_tokens")
    )


def compute_truncation_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return ``context_limit, docs_cut, tokens_kept, tokens_lost`` after truncating all documents to each limit."""
    limit = col("context_limit")
    in_range = (col("n_tokens") <= limit) & coalesce(
        limit < col("next_length"), lit(True)
    )
    below_min = (limit < col("n_tokens")) & (
        col("n_docs") + col("docs_longer") == col("total_docs")
    )
    tokens_kept = when(below_min, limit * col("total_docs")).otherwise(
        _tokens_kept_at_limit(limit)
    )
    return (
        histogram.withColumn(
            "context_limit", explode(lit(list(limits)).cast("array<long>"))
        )
        .filter(in_range | below_min)
        .select(
            limit,
            when(below_min, col("total_docs"))
            .otherwise(col("docs_longer"))
            .alias("docs_cut"),
            tokens_kept.alias("tokens_kept"),
            (col("total_tokens") - tokens_kept).alias("tokens_lost"),
        )
    )


def _tokens_kept_at_limit(limit: Column) -> Column:
    """Return the token count after truncation. Valid for limits between the row's ``n_tokens`` and ``next_length``."""
    return col("total_tokens") - col("tokens_longer") + limit * col("docs_longer")


def _with_suffix_sums(counts: DataFrame) -> DataFrame:
    """Add suffix sums, computed in parallel per length band. Only one row per band enters the unpartitioned window."""

    def sum_preceding(column: str, window: WindowSpec) -> Column:
        return F.sum(column).over(window) - col(column)

    length = col("n_tokens")
    banded = counts.withColumns(
        {"band": floor(length / _LENGTHS_PER_BAND), "tokens": length * col("n_docs")}
    )
    global_window = Window.orderBy(desc("band"))
    unbounded_window = global_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    band_stats = (
        banded.groupBy("band")
        .agg(
            F.sum("n_docs").alias("n_docs"),
            F.sum("tokens").alias("tokens"),
            F.min(length).alias("shortest"),
        )
        .select(
            "band",
            lag("shortest").over(global_window).alias("shortest_above"),
            sum_preceding("n_docs", global_window).alias("docs_above"),
            sum_preceding("tokens", global_window).alias("tokens_above"),
            F.sum("n_docs").over(unbounded_window).alias("total_docs"),
            F.sum("tokens").over(unbounded_window).alias("total_tokens"),
        )
    )
    band_window = Window.partitionBy("band").orderBy(length.desc())
    return banded.join(band_stats, "band").select(
        "n_tokens",
        "n_docs",
        coalesce(lag(length).over(band_window), "shortest_above").alias("next_length"),
        (col("docs_above") + sum_preceding("n_docs", band_window)).alias("docs_longer"),
        (col("tokens_above") + sum_preceding("tokens", band_window)).alias(
            "tokens_longer"
        ),
        "total_docs",
        "total_tokens",
    )
