"""Detect exact and near-exact benchmark passages in training documents using spaced seeds.

A seed is the hash of a word window under a mask that ignores some positions. Positions are assigned round-robin to
k + 2 lanes, with one mask per pair of lanes. Any k substitutions leave at least two lanes unchanged, so two windows
that differ in at most k words always share a seed. Corpus and benchmark windows are joined on seed, and each candidate
pair is verified word by word.

The corpus is scanned once. A Bloom filter of the benchmark seeds drops nearly all corpus windows before the shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    isnotnull,
    sort_array,
    struct,
    when,
    zip_with,
)

from basketry.llm.frames import (
    ROW_KEY,
    Columns,
    join_doc_results,
    select_keyed_texts,
    map_batches,
    slice_batches,
    text_column,
)
from basketry.llm.words import TokenizedTexts, splitmix64
from basketry.operators.skew import join_salted_by_column, join_many_to_many
from basketry.sources.scratch import materialize

# Caps the Bloom filter at 64 MB. Exceeding its capacity only lets more false positives through to the join.
MAX_FILTER_BITS = 2**29

_BLOOM_BITS_PER_SEED = 64
_BLOOM_NUM_HASHES = 6
_WINDOW_SCHEMA = "start long, end long, words array<long>, seeds array<long>"


@dataclass(frozen=True)
class MatchConfig:
    """Matching thresholds: an overlap is ``window`` consecutive words, of which at most ``substitutions`` differ.

    Benchmark items shorter than ``window`` must match exactly and in full. Items with fewer than ``min_words`` words
    are ignored because they could match by chance.
    """

    window: int = 13
    substitutions: int = 2
    min_words: int = 8

    def __post_init__(self):
        if not (
            0 <= self.substitutions <= self.window - 2
            and 0 < self.min_words <= self.window
        ):
            raise ValueError(
                f"a window needs two more words than substitutions, and no fewer than min_words: {self}"
            )

    def seeds(self, hashes: np.ndarray, size: int) -> list[np.ndarray]:
        """Return one array per mask, containing the seed of every window of ``size`` word hashes."""
        n_lanes = self.substitutions + 2 if size == self.window else 2
        n_windows = max(len(hashes) - size + 1, 0)
        lanes = np.zeros((n_lanes, n_windows), np.uint64)
        for position, factor in enumerate(
            splitmix64(size * self.window + np.arange(size)) | 1
        ):
            lanes[position % n_lanes] += (
                hashes[position : position + n_windows] * factor
            )
        return [lane_a + lane_b for lane_a, lane_b in combinations(lanes, 2)]


def find_overlap_spans(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``doc_id, text_hash, start, end, item_id, substitutions`` for each span that overlaps the benchmark.

    ``benchmark`` has the columns ``item_id, text``. Words are runs of letters and digits; case, punctuation and
    whitespace are ignored. Overlapping windows are merged into one span, with offsets in code points and an exclusive
    end. Each span takes the item and substitution count of its best-matching window, breaking ties by lowest item id.

    Null and empty texts never match on either side. Null ids are treated as ordinary ids. Spans from duplicate rows
    are deduplicated. The result is empty if either input is empty.
    """

    def extract_benchmark_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[Columns]:
        for batch in slice_batches(batches):
            words = TokenizedTexts(batch["text"])
            hashes = words.hashes()
            sizes = np.minimum(words.counts, matching.window)
            for size in np.unique(sizes[sizes >= matching.min_words]).tolist():
                seeds = matching.seeds(hashes, size)
                start_indices = np.flatnonzero(
                    sizes[words.text_no[: len(seeds[0])]] == size
                )
                yield _build_window_columns(
                    batch, words, hashes, seeds, start_indices, size
                )

    items = benchmark.select(col("item_id").cast("long"), text_column()).toDF(
        "item_id", "text"
    )
    windows = map_batches(
        items, extract_benchmark_windows, f"item_id long, {_WINDOW_SCHEMA}"
    )
    benchmark_windows = materialize(
        windows.groupBy("words", "seeds").agg(F.min("item_id").alias("item_id"))
    )
    candidates = materialize(_find_candidate_windows(docs, benchmark_windows, matching))

    # Deduplicate windows so that each is verified once, regardless of how many documents contain it.
    distinct_windows = materialize(candidates.select("words", "seeds").distinct())
    seed_matches = join_many_to_many(
        distinct_windows.select("words", explode("seeds").alias("seed")),
        benchmark_windows.select(
            col("words").alias("test_words"), "item_id", explode("seeds").alias("seed")
        ),
        ["seed"],
    )
    n_mismatches = F.size(
        F.filter(
            zip_with("words", "test_words", lambda a, b: ~a.eqNullSafe(b)),
            lambda flag: flag,
        )
    )
    max_mismatches = when(
        F.size("words") == matching.window, matching.substitutions
    ).otherwise(0)
    best_match = F.min(struct(n_mismatches.alias("substitutions"), "item_id")).alias(
        "closest"
    )
    verified = (
        seed_matches.filter(n_mismatches <= max_mismatches)
        .groupBy("words")
        .agg(best_match)
    )
    matched_windows = join_salted_by_column(
        candidates.drop("seeds"), verified, "words", "doc_id"
    )
    # Deduplicate first: each text is merged in a single task, so a heavily duplicated row would cause skew.
    return _merge_windows(matched_windows.drop("words").distinct())


def mark_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add an ``overlaps`` array (see :func:`find_overlap_spans`) and a ``contaminated`` flag to each row of ``docs``."""
    span = struct("start", "end", "item_id", "substitutions")
    spans = find_overlap_spans(docs, benchmark, matching)
    doc_overlaps = materialize(
        spans.groupBy(*ROW_KEY).agg(sort_array(collect_list(span)).alias("overlaps"))
    )
    new_columns = {
        "contaminated": isnotnull("overlaps"),
        "overlaps": coalesce("overlaps", array()),
    }
    return join_doc_results(docs, doc_overlaps).withColumns(new_columns)


def _find_candidate_windows(
    docs: DataFrame, benchmark_windows: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Return the document windows with at least one seed that passes the benchmark's Bloom filter."""
    sizes, n_seeds = benchmark_windows.agg(
        collect_set(F.size("words")), F.sum(F.size("seeds"))
    ).first()
    bloom_bc = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(benchmark_windows.select(explode("seeds")), n_seeds or 0)
    )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches):
            words = TokenizedTexts(batch["text"])
            hashes = words.hashes()
            for size in sizes:
                seeds = matching.seeds(hashes, size)
                start_indices = np.unique(
                    np.concatenate(
                        [
                            _probe_bloom_filter(mask_seeds, bloom_bc.value)
                            for mask_seeds in seeds
                        ]
                    )
                )
                yield _build_window_columns(
                    batch, words, hashes, seeds, start_indices, size
                )

    return map_batches(
        select_keyed_texts(docs), scan, f"doc_id long, text_hash long, {_WINDOW_SCHEMA}"
    )


def _build_window_columns(
    batch: pa.RecordBatch,
    words: TokenizedTexts,
    hashes: np.ndarray,
    seeds: list[np.ndarray],
    start_indices: np.ndarray,
    size: int,
) -> Columns:
    """Return the non-text and ``_WINDOW_SCHEMA`` columns for windows at ``start_indices`` that lie within one text."""

    def to_list_array(matrix: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(
            np.arange(len(matrix) + 1) * matrix.shape[1], matrix.view(np.int64).ravel()
        )

    start_indices = start_indices[
        words.text_no[start_indices] == words.text_no[start_indices + size - 1]
    ]
    last_indices = start_indices + size - 1
    return [
        *batch.drop_columns(["text"]).take(words.text_no[start_indices]).columns,
        words.starts[start_indices],
        words.starts[last_indices] + words.lengths[last_indices],
        to_list_array(hashes[start_indices[:, None] + np.arange(size)]),
        to_list_array(
            np.stack([mask_seeds[start_indices] for mask_seeds in seeds], axis=1)
        ),
    ]


def _build_bloom_filter(seeds: DataFrame, n_seeds: int) -> np.ndarray:
    n_bits = min(
        2 ** max((n_seeds * _BLOOM_BITS_PER_SEED).bit_length(), 6), MAX_FILTER_BITS
    )

    def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for probe in range(_BLOOM_NUM_HASHES):
                bit_indices = _bloom_bit_index(
                    batch[0].to_numpy().view(np.uint64), probe, n_bits
                )
                yield bit_indices >> 6, 1 << (bit_indices & 63)

    nonzero_words = (
        map_batches(seeds, set_bits, "word long, bits long")
        .groupBy("word")
        .agg(bit_or("bits"))
        .toArrow()
    )
    bloom = np.zeros(n_bits // 64, np.int64)
    bloom[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
    return bloom


def _probe_bloom_filter(seeds: np.ndarray, bloom: np.ndarray) -> np.ndarray:
    candidate_indices = np.arange(len(seeds))
    for probe in range(_BLOOM_NUM_HASHES):
        bit_indices = _bloom_bit_index(seeds, probe, 64 * len(bloom))
        hits = np.flatnonzero(bloom.take(bit_indices >> 6) >> (bit_indices & 63) & 1)
        candidate_indices = candidate_indices[hits]
        seeds = seeds[hits]
    return candidate_indices


def _bloom_bit_index(seeds: np.ndarray, probe: int, n_bits: int) -> np.ndarray:
    """Map each seed to a bit index in the Bloom filter using multiply-shift hashing."""
    return (
        seeds * (splitmix64(np.array([probe])) | 1) >> 65 - n_bits.bit_length()
    ).view(np.int64)


def _merge_windows(windows: DataFrame) -> DataFrame:
    window_spec = Window.partitionBy(*ROW_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        windows.withColumn("opens", when(col("start") < prev_max_end, 0).otherwise(1))
        .withColumn("passage", F.sum("opens").over(window_spec))
        .groupBy(*ROW_KEY, "passage")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.min("closest").alias("closest"),
        )
        .select(*ROW_KEY, "start", "end", "closest.item_id", "closest.substitutions")
    )
