"""Duplicate file detection on a table of ``file_name, dropped_at, line_no, line_text``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    conv,
    count,
    lit,
    sha2,
    struct,
    substring,
    xxhash64,
)

from basketry.operators.ordering import with_window_columns
from basketry.operators.skew import join_lookup
from basketry.sources.drops import FILE_KEY
from basketry.sources.scratch import materialize


def find_redelivered_files(lines: DataFrame) -> DataFrame:
    """Find files with the same name and lines as an earlier file. Loading them would create duplicate rows.

    A cheap, order-independent digest selects candidates. Only those are numbered and compared in order, using a
    SHA-256 hash of each line and its position.
    """
    lines = lines.withColumn("line_text", coalesce("line_text", lit("")))
    unordered_digests = _compute_file_digests(lines, [xxhash64("line_text")])
    duplicate_digests = (
        unordered_digests.groupBy("file_name", "digest")
        .count()
        .filter(col("count") > 1)
    )
    candidates = materialize(
        join_lookup(
            unordered_digests, duplicate_digests, ["file_name", "digest"], "left_semi"
        ).select(*FILE_KEY)
    )

    numbered_lines = with_window_columns(
        lines.join(candidates, FILE_KEY, "left_semi"), FILE_KEY, ["line_no"]
    )
    hashed_lines = numbered_lines.withColumn(
        "hash", sha2(concat_ws(":", "position", "line_text"), 256)
    )
    ordered_digests = _compute_file_digests(
        hashed_lines,
        [conv(substring("hash", start, 16), 16, 10) for start in (1, 17, 33, 49)],
    )
    first_deliveries = ordered_digests.groupBy("file_name", "digest").agg(
        F.min("dropped_at").alias("first_dropped_at")
    )
    return (
        join_lookup(ordered_digests, first_deliveries, ["file_name", "digest"])
        .filter(col("dropped_at") > col("first_dropped_at"))
        .select(*FILE_KEY, "first_dropped_at", "digest.line_count")
    )


def _compute_file_digests(lines: DataFrame, hash_words: Sequence[Column]) -> DataFrame:
    """Compute each file's line count and sums of 64-bit hash words. The sums do not depend on partitioning."""
    hash_sums = (
        F.sum(word.cast("decimal(28, 0)")).alias(f"sum_{index}")
        for index, word in enumerate(hash_words)
    )
    return lines.groupBy(*FILE_KEY).agg(
        struct(count("*").alias("line_count"), *hash_sums).alias("digest")
    )
