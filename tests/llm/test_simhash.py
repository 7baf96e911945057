import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from basketry.llm.queries import read_table, simhash_dedup
from basketry.llm.simhash import (
    SimHashSearchConfig,
    _assign_buckets,
    cluster_fingerprints,
    find_near_duplicate_groups,
    with_fingerprints,
)
from basketry.session import create_local_df
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    label_connected_components,
    generate_text,
)


def fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_components(
    fingerprints: dict[int, int], max_distance: int = 3
) -> dict[int, int]:
    edges = (
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    )
    return label_connected_components(fingerprints, edges)


def test_query_matches_brute_force(spark, sample_dir):
    fingerprints = {
        row.doc_id: fingerprint(row.text)
        for row in read_table(spark, sample_dir, "documents").collect()
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in brute_force_components(fingerprints).items()
    ]
    assert_same_rows(simhash_dedup(spark, sample_dir).collect(), expected)


def test_fingerprints_match_reference_for_edge_cases_ties_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "two shingles tie here",
        "A\x1cB\u0085É c d",
        "a " * 70_000,
        generate_text(0, 70_000),
    ]
    rows = with_fingerprints(
        documents(spark, [(1, text, "x") for text in texts], "fingerprint string")
    ).collect()
    assert [row.fingerprint % 2**64 for row in rows] == list(map(fingerprint, texts))


@pytest.mark.parametrize(
    "ring",
    [
        SimHashSearchConfig(),
        SimHashSearchConfig(3, 4, 1),
        SimHashSearchConfig(3, 5, 3),
        SimHashSearchConfig(2, 7, 7),
    ],
)
def test_pairs_at_max_distance_share_a_key_that_passes_chain_checks(ring):
    masks = ring.key_masks()
    checks = [
        (chain_masks.tolist(), max_bits)
        for chain_masks, max_bits in ring.chain_checks()
    ]
    for bits in combinations(range(64), ring.max_distance):
        diff_mask = sum(1 << bit for bit in bits)
        assert any(
            all(
                (diff_mask & chain_masks[start]).bit_count() <= max_bits
                for chain_masks, max_bits in checks
            )
            for start, mask in masks
            if not diff_mask & mask
        )


def test_default_keys_have_32_bits():
    assert [mask.bit_count() for _, mask in SimHashSearchConfig().key_masks()] == [
        32
    ] * 24


@pytest.mark.parametrize(
    ("ring", "strip_size"),
    [
        (SimHashSearchConfig(), 16),
        (SimHashSearchConfig(5, 7, 3), 1024),
        (SimHashSearchConfig(1, 4, 2), 4),
    ],
)
def test_transitive_matches_and_skewed_buckets_match_brute_force(
    spark, fragmented, ring, strip_size
):
    rng = random.Random(0)

    def flip_random_bits(value: int, num_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    random_walk = [rng.getrandbits(64)]
    for _ in range(100):
        random_walk.append(
            flip_random_bits(random_walk[-1], rng.randint(1, ring.max_distance + 1))
        )
    values = [
        *random_walk,
        *(flip_random_bits(random_walk[0], rng.randint(0, 7)) for _ in range(200)),
        0,
        7,
        2**63,
        2**64 - 1,
    ]
    fingerprints = dict(enumerate(rng.sample(values, len(values)), -20))
    signed_rows = [
        (doc_id, value - (value >> 63 << 64)) for doc_id, value in fingerprints.items()
    ]
    clusters_df = cluster_fingerprints(
        create_local_df(spark, signed_rows, "doc_id long, fingerprint long"),
        ring,
        strip_size,
    )
    assert dict(clusters_df.drop("fingerprint").collect()) == brute_force_components(
        fingerprints, ring.max_distance
    )


def test_lane_masks_cover_all_3_bit_differences_and_leave_12_bits_unmasked():
    lane_masks = SimHashSearchConfig().lane_masks()
    for bits in combinations(range(64), 3):
        diff_mask = sum(1 << bit for bit in bits)
        assert any(not diff_mask & mask for mask in lane_masks)
    assert {
        (key_mask | mask).bit_count()
        for _, key_mask in SimHashSearchConfig().key_masks()
        for mask in lane_masks
    } == {64 - 12}


def test_splitting_skewed_bucket_preserves_components(spark, fragmented):
    fingerprints = dict(enumerate(random.Random(1).sample(range(2**20), 600)))
    fingerprints_df = create_local_df(
        spark, fingerprints.items(), "doc_id long, fingerprint long"
    )
    expected = brute_force_components(fingerprints)
    assert 100 < len(set(expected.values())) < 500
    assert (
        dict(
            cluster_fingerprints(fingerprints_df, strip_size=8)
            .drop("fingerprint")
            .collect()
        )
        == expected
    )


def test_replication_factor_does_not_grow_with_skewed_bucket_size(spark):
    def compute_replication_factor(num_rows: int) -> float:
        fingerprints_df = spark.range(num_rows).selectExpr(
            f"pmod(xxhash64(id), {2**32}) AS fingerprint"
        )
        return (
            _assign_buckets(
                fingerprints_df, SimHashSearchConfig(), strip_size=64
            ).count()
            / num_rows
        )

    assert (
        compute_replication_factor(8000) == compute_replication_factor(4000) == 23 + 56
    )


def test_duplicate_rows_and_null_ids(spark):
    rows = [
        (3, "same"),
        (3, "same"),
        (2, "SAME "),
        (None, "same"),
        (None, "alone"),
        (5, None),
        (4, ""),
    ]
    result_df = find_near_duplicate_groups(
        documents(spark, [(*row, "x") for row in rows], "component_id string")
    )
    expected = [(3, 2), (3, 2), (2, 2), (None, 2), (None, None), (5, 4), (4, 4)]
    assert_same_rows(result_df.drop("fingerprint").collect(), expected)


def test_empty_table(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
