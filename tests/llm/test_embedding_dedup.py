import math
from collections import Counter
from itertools import combinations_with_replacement

import numpy as np
import pytest

from basketry.llm import embedding_dedup as module
from basketry.llm.cover_tree import (
    CoverTree,
    compute_tree_layout,
    cosine_to_distance,
    find_similar_ranges,
)
from basketry.llm.embedding_dedup import (
    _assign_blocks_to_panels,
    _plan_block_comparisons,
    _build_cell_index,
    find_embedding_duplicates,
)
from basketry.llm.queries import embedding_dedup, read_table
from basketry.session import create_local_df
from tests.llm.corpus import label_connected_components

SCHEMA = "vec_id long, embedding array<double>"


def l2_normalize(points: np.ndarray) -> np.ndarray:
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def generate_clustered_points(seed: int, dimensions: int) -> np.ndarray:
    """Generate shuffled points in clusters ranging from exact duplicates to a spread near the similarity threshold."""
    rng = np.random.default_rng(seed)
    clusters = [
        l2_normalize(rng.normal(size=(1, dimensions)))
        + noise * l2_normalize(rng.normal(size=(size, dimensions)))
        for size, noise in [
            (60, 0),
            (150, 0.02),
            (60, 0.25),
            (60, 0.36),
            (70, 0.5),
            (100, 9),
        ]
    ]
    return l2_normalize(rng.permutation(np.concatenate(clusters)))


def build_tree(points: np.ndarray) -> CoverTree:
    order, levels = compute_tree_layout(points)
    assert sorted(order) == list(range(len(points)))
    return CoverTree(points[order], levels)


def brute_force_duplicates(
    ids: list[int], points: np.ndarray, min_cosine: float = 0.9
) -> list[tuple]:
    adjacency = l2_normalize(points) @ l2_normalize(points).T >= min_cosine
    component_ids = label_connected_components(
        ids, ((ids[a], ids[b]) for a, b in np.argwhere(adjacency))
    )
    return sorted(
        (id_, n - 1, component_ids[id_], component_ids[id_] == id_)
        for id_, n in zip(ids, adjacency.sum(axis=1), strict=True)
    )


def test_tree_levels_satisfy_covering_and_separation_invariants():
    tree = build_tree(generate_clustered_points(0, 6))
    for level in range(1, 12):
        nodes, radius = tree.nodes(level), 2 / 2**level
        centres = tree.points[nodes.centres]
        distances = np.linalg.norm(centres[:, None] - centres, axis=2)[
            np.triu_indices(len(centres), 1)
        ]
        parents = np.searchsorted(tree.nodes(level - 1).centres, nodes.centres, "right")
        sibling_mask = (parents[:, None] == parents)[np.triu_indices(len(centres), 1)]
        assert (
            nodes.radii.max() <= radius + 1e-9
            and (distances[sibling_mask] > radius - 1e-9).all()
        )


@pytest.mark.parametrize("dimensions", [2, 5, 64])
@pytest.mark.parametrize("min_cosine", [-0.5, 0.9, 0.9999])
def test_traversal_yields_each_similar_pair_once(dimensions, min_cosine):
    points = generate_clustered_points(dimensions, dimensions)
    for left, right in [
        (build_tree(points[:300]), build_tree(points[200:])),
        (build_tree(points[:1]), build_tree(points[:1])),
    ]:
        pair_counts = np.zeros((len(left.points), len(right.points)), int)
        for ranges in find_similar_ranges(left, right, min_cosine):
            for rows, columns in ranges.transpose(2, 0, 1):
                pair_counts[slice(*rows), slice(*columns)] += 1
        assert (pair_counts == (left.points @ right.points.T >= min_cosine)).all()


@pytest.mark.parametrize(("dimensions", "min_cosine"), [(3, 0.995), (24, 0.9)])
def test_groups_match_brute_force_across_cells_and_blocks(
    spark, fragmented, dimensions, min_cosine
):
    points = 7 * generate_clustered_points(1, dimensions)
    ids = list(range(-100, 400))
    embeddings_df = create_local_df(
        spark, zip(ids, points.tolist(), strict=True), SCHEMA
    )
    assert sorted(
        find_embedding_duplicates(embeddings_df, min_cosine, block_size=50).collect()
    ) == brute_force_duplicates(ids, points, min_cosine)


def test_dense_cluster_is_counted_without_pairwise_comparison(spark):
    vectors_df = create_local_df(
        spark,
        enumerate(generate_clustered_points(2, 24).tolist()),
        "vec_id long, vector array<double>",
    )
    _, _, cell_pairs_df = _build_cell_index(
        vectors_df, cosine_to_distance(0.9), block_size=100
    )
    assert cell_pairs_df.filter("is_whole AND a = b AND a.size = 150").count() == 1


def test_block_pairs_are_compared_once_and_blocks_are_shuffled_once_per_panel(
    spark, monkeypatch
):
    monkeypatch.setattr(module, "_PANEL_COMPONENTS", 15 * 10 * 64)
    monkeypatch.setattr(module, "_TASKS_PER_CORE", 0)
    cells_df = create_local_df(spark, [("64", 600)], "cell string, size long")
    blocks_df = _assign_blocks_to_panels(cells_df, block_size=10)
    comparisons = _plan_block_comparisons(
        blocks_df, cells_df.selectExpr("struct(cell) AS a", "struct(cell) AS b")
    ).collect()
    block_pairs = sorted(
        (row.block_id, partner) for row in comparisons for partner in row.partners
    )
    assert block_pairs == list(
        combinations_with_replacement(
            sorted(row.block_id for row in blocks_df.collect()), 2
        )
    )
    assert (
        len(comparisons) == 60 * 4
        and max(Counter(row.panels for row in comparisons).values()) == 30
    )


def test_invalid_and_mismatched_vectors_have_no_duplicates(spark):
    edge_cases = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
        [1.0, 0.0, 0.0],
    ]
    rows = [
        *enumerate(edge_cases + edge_cases[:-1]),
        (20, [1e300, 0.0]),
        *[(21, [1e-300, 0.0])] * 2,
        (None, [1.0, 0.0]),
    ]
    result_df = find_embedding_duplicates(
        create_local_df(spark, [(*row, "x") for row in rows], f"{SCHEMA}, cell string")
    )
    assert sorted(result_df.collect()) == [
        *((n, 0, n, True) for n in range(13)),
        (20, 1, 20, True),
        (21, 1, 20, False),
    ]


def test_empty_table(spark):
    assert find_embedding_duplicates(create_local_df(spark, [], SCHEMA)).collect() == []


def test_query_matches_brute_force(spark, sample_dir):
    ids, points, _ = zip(
        *read_table(spark, sample_dir, "embeddings").collect(), strict=True
    )
    assert sorted(
        embedding_dedup(spark, sample_dir).collect()
    ) == brute_force_duplicates(list(ids), np.array(points))
