"""Near-duplicate detection with SimHash fingerprints and the pigeonring principle (Qin and Xiao, 2018).

The 64 bits are split into a ring of m segments. If two fingerprints are within Hamming distance d, there is a starting
segment from which every chain of l consecutive segments has at most l * d / m differing bits. With m = 8 and d = 3, the
first two segments of the chain must match and at most one of the next three may differ. This prefix yields 32-bit
bucket keys, compared with 16 bits from the pigeonhole principle alone. Within a bucket, candidate pairs are filtered on
the whole chain before the full Hamming distance is computed.

Near duplicates share buckets, which causes skew. Heavily skewed buckets are subdivided by *lanes*, which take every
eighth bit and therefore span all segments. Three differing bits leave at least five lanes equal, and adding five lanes
to the key leaves 12 bits unconstrained. Each sub-bucket therefore holds at most 4,096 fingerprints, so the cost stays
linear in the size of a near-duplicate group.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from basketry.llm.forest import UnionFind
from basketry.llm.frames import Columns, map_batches, to_utf8_bytes, with_text_columns
from basketry.operators.graph import connected_components
from basketry.operators.skew import join_salted_by_column, repartition_by_key
from basketry.sources.scratch import materialize

HASH_SEED = 42

_SHINGLES_PER_BLOCK = 2**16 - 1


@dataclass(frozen=True)
class SimHashSearchConfig:
    """Fingerprint search parameters. Bucket keys are built from the first ``key_length`` segments of a chain.

    Only ``max_distance`` affects the result. A longer key gives smaller buckets, but more buckets per fingerprint.
    """

    max_distance: int = 3
    segments: int = 8
    key_length: int = 5

    def __post_init__(self):
        if not (
            0 <= self.max_distance < self.segments <= 64
            and 0 < self.key_length <= self.segments
        ):
            raise ValueError(
                f"a ring needs more segments than differing bits, and no fewer than its key: {self}"
            )

    def budget(self, length: int) -> int:
        """Return the maximum number of differing bits allowed in a chain of ``length`` segments."""
        return length * self.max_distance // self.segments

    def mask(self, start: int, offsets: range | set[int]) -> int:
        """Return the bitmask of the segments at the given ``offsets`` from segment ``start``."""
        return sum(
            1 << bit
            for bit in range(64)
            if (bit * self.segments // 64 - start) % self.segments in offsets
        )

    def key_masks(self) -> list[tuple[int, int]]:
        """Return the start segment and mask of bits that must match, for each valid choice of differing segments."""
        offsets = range(self.key_length)
        return [
            (start, self.mask(start, set(offsets) - set(differing)))
            for start in range(self.segments)
            for differing in combinations(offsets, self.budget(self.key_length))
            if all(
                n_diffs <= self.budget(offset + 1)
                for n_diffs, offset in enumerate(differing, 1)
            )
        ]

    @property
    def lanes(self) -> int:
        return 2 * self.max_distance + 2

    def lane_masks(self) -> list[int]:
        """Return the mask of bits that must match, for each choice of differing lanes."""
        return [
            sum(1 << bit for bit in range(64) if bit % self.lanes not in differing)
            for differing in combinations(range(self.lanes), self.max_distance)
        ]

    def chain_checks(self) -> list[tuple[np.ndarray, int]]:
        """Return ``(masks, budget)`` for the longest chain with each budget, with one mask per start segment."""
        max_length_by_budget = {
            self.budget(length): length for length in range(1, self.segments)
        }
        return [
            (
                np.array(
                    [self.mask(start, range(length)) for start in range(self.segments)],
                    np.uint64,
                ),
                budget,
            )
            for budget, length in max_length_by_budget.items()
        ]


def with_fingerprints(docs: DataFrame, shingle_size: int = 3) -> DataFrame:
    """Add a 64-bit SimHash ``fingerprint``. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace and A-Z is lowercased. Repeated shingles count once per occurrence. Text with
    fewer than ``shingle_size`` words forms a single shingle. Null text, or text with no words, has fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> Columns:
        return [
            np.frombuffer(
                b"".join(
                    _compute_simhash(text, shingle_size)
                    for text in to_utf8_bytes(texts)
                ),
                "<i8",
            )
        ]

    return with_text_columns(docs, compute_fingerprints, "fingerprint long")


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_size: int = 3,
    ring: SimHashSearchConfig = SimHashSearchConfig(),
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` via :func:`with_fingerprints` and :func:`cluster_fingerprints`."""
    return cluster_fingerprints(with_fingerprints(docs, shingle_size), ring)


def cluster_fingerprints(
    fingerprints: DataFrame,
    ring: SimHashSearchConfig = SimHashSearchConfig(),
    strip_size: int = 1024,
) -> DataFrame:
    """Cluster fingerprints into connected components and return ``doc_id, fingerprint, component_id``.

    Fingerprints within Hamming distance ``ring.max_distance`` are linked, and ``component_id`` is the smallest
    ``doc_id`` in the component. The search is exact, and identical fingerprints are deduplicated beforehand. A bucket
    with more than ``strip_size`` distinct fingerprints is split into strips, and each pair of strips is compared
    independently. The bucket is first subdivided by lanes if that replicates fewer rows.

    All input rows are returned, including duplicates. A row with a null id creates no edges; it gets the component of
    the documents with the same fingerprint, or null if there are none. Empty input returns no rows.
    """
    fingerprints = materialize(
        fingerprints.select(col("doc_id").cast("long"), "fingerprint")
    )
    deduped = materialize(
        fingerprints.dropna()
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("first_id"))
    )
    buckets = repartition_by_key(
        _assign_buckets(deduped, ring, strip_size), "bucket"
    ).sortWithinPartitions("bucket")
    edges = materialize(
        map_batches(
            buckets, partial(_link_buckets, ring=ring), "a long, b long"
        ).distinct()
    )

    linked = materialize(
        connected_components(edges)
        .toDF("fingerprint", "component")
        .join(deduped, "fingerprint")
    )
    min_ids = linked.groupBy("component").agg(F.min("first_id").alias("lowest_id"))
    labeled = join_salted_by_column(linked, min_ids, "component", "fingerprint").select(
        "fingerprint", "lowest_id"
    )
    components = deduped.join(labeled, "fingerprint", "left").select(
        "fingerprint", coalesce("lowest_id", "first_id").alias("component_id")
    )
    clustered = join_salted_by_column(
        fingerprints, components, "fingerprint", "doc_id", "left"
    )
    return clustered.select("doc_id", "fingerprint", "component_id")


def _compute_simhash(text: bytes, shingle_size: int) -> bytes:
    words = text.lower().split()
    shifted = (
        islice(words, shift, None) for shift in range(min(shingle_size, len(words)))
    )
    hashes = np.fromiter(
        map(
            xxh64_intdigest,
            map(b" ".join, zip(*shifted, strict=False)),
            repeat(HASH_SEED),
        ),
        "<u8",
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BLOCK):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BLOCK].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _assign_buckets(
    fingerprints: DataFrame, ring: SimHashSearchConfig, strip_size: int
) -> DataFrame:
    """Return ``bucket, start, fingerprint`` rows. Bucket hash collisions only cause extra comparisons."""
    keys = (
        struct(
            _bucket_key(lit(i), mask).alias("key"),
            lit(start).cast("byte").alias("start"),
        )
        for i, (start, mask) in enumerate(ring.key_masks())
    )
    keyed = fingerprints.select("fingerprint", inline(array(*keys)))
    oversized = _find_oversized_buckets(keyed, strip_size)
    hot_keys = oversized.filter(
        col("strips") > math.comb(ring.lanes, ring.max_distance)
    )
    if not hot_keys.isEmpty():
        lane_keys = (
            _bucket_key(xxhash64("key", lit(i)), mask)
            for i, mask in enumerate(ring.lane_masks())
        )
        hot_rows = repartition_by_key(
            keyed.join(hot_keys, "key", "left_semi"), "fingerprint"
        )
        subdivided = hot_rows.withColumn("key", explode(array(*lane_keys)))
        keyed = keyed.join(hot_keys, "key", "left_anti").unionByName(subdivided)
        oversized = oversized.union(_find_oversized_buckets(subdivided, strip_size))
    n_strips = coalesce("strips", lit(1))
    strip_id = pmod(xxhash64("fingerprint"), n_strips)
    replicated = keyed.join(oversized, "key", "left").withColumn(
        "other", explode(sequence(lit(0), n_strips - 1))
    )
    bucket = xxhash64("key", least(strip_id, "other"), greatest(strip_id, "other"))
    return replicated.select(bucket.alias("bucket"), "start", "fingerprint")


def _bucket_key(seed: Column, mask: int) -> Column:
    """Hash the fingerprint bits selected by the unsigned 64-bit ``mask``."""
    return xxhash64(seed, col("fingerprint").bitwiseAND(mask - (mask >> 63 << 64)))


def _find_oversized_buckets(keyed: DataFrame, strip_size: int) -> DataFrame:
    """Return ``key, strips`` for buckets that need more than one strip."""
    strip_counts = keyed.groupBy("key").agg(
        ceil(count("*") / strip_size).alias("strips")
    )
    return materialize(strip_counts.filter(col("strips") > 1))


def _link_buckets(
    batches: Iterator[pa.RecordBatch], ring: SimHashSearchConfig
) -> Iterator[Columns]:
    """Yield the edges of a spanning forest of matching fingerprints. The input must be sorted by bucket.

    Each row is compared with the later rows in its bucket, one offset at a time.
    """
    checks = ring.chain_checks()
    for batch in _rebatch_by_bucket(batches):
        buckets, starts, fingerprints = (column.to_numpy() for column in batch.columns)
        unique_fingerprints, node_ids = np.unique(fingerprints, return_inverse=True)
        bucket_ends = np.searchsorted(buckets, buckets, "right")
        union_find = UnionFind(len(unique_fingerprints))
        active = np.arange(len(batch))
        offset = 1
        while len(active := active[active + offset < bucket_ends[active]]):
            candidates = active
            diff_bits = (fingerprints[active] ^ fingerprints[active + offset]).view(
                np.uint64
            )
            for chain_masks, budget in checks:
                within_budget = (
                    np.bitwise_count(diff_bits & chain_masks[starts[candidates]])
                    <= budget
                )
                candidates = candidates[within_budget]
                diff_bits = diff_bits[within_budget]
            candidates = candidates[np.bitwise_count(diff_bits) <= ring.max_distance]
            union_find.link(node_ids[candidates], node_ids[candidates + offset])
            offset += 1
        non_roots = np.flatnonzero(
            union_find.roots != np.arange(len(unique_fingerprints))
        )
        yield unique_fingerprints[non_roots], unique_fingerprints[
            union_find.roots[non_roots]
        ]


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    carryover = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*carryover, batch])
        buckets = combined["bucket"].to_numpy()
        last_bucket_start = np.searchsorted(buckets, buckets[-1])
        carryover = [combined.slice(last_bucket_start)]
        yield combined.slice(0, last_bucket_start)
    yield from carryover
