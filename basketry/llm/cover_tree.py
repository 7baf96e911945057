"""Cover tree construction and dual-tree traversal for blocks of unit vectors (Beygelzimer et al., 2006).

The root covers the whole sphere with radius 2. At each level, a node's points are covered by children of half its
radius, and the first child shares the parent's centre. In depth-first order, each node is therefore a contiguous range
of points starting at its centre. The tree only stores that order and the level at which each point becomes a centre.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Distances derived from dot products have a floating-point error of up to about 1e-8. Bounds include this tolerance so
# that borderline pairs are always decided by the cosine similarity of the two points.
DISTANCE_EPSILON = 1e-6

# Maximum tree depth. Points that still coincide at this level become separate leaves.
_MAX_LEVEL = 20
_NODES_PER_STEP = 32
_PAIRS_PER_STEP = 2**18


class TreeLevel(NamedTuple):
    """One level of a tree. ``ends`` and ``radii`` are indexed by the position of a node's centre in ``points``."""

    points: np.ndarray
    centres: np.ndarray
    ends: np.ndarray
    radii: np.ndarray


class CoverTree(NamedTuple):
    points: np.ndarray
    levels: np.ndarray

    def nodes(self, level: int) -> TreeLevel:
        """Return the nodes at ``level``, each with the distance from its centre to its farthest point."""
        centres = np.flatnonzero(self.levels <= level).astype(np.int32)
        ends = np.zeros(len(self.points), np.int32)
        radii = np.zeros(len(self.points))
        ends[centres] = np.r_[centres[1:], len(self.points)]
        members = np.flatnonzero(self.levels > level)
        member_centres = centres[np.searchsorted(centres, members) - 1]
        np.maximum.at(
            radii,
            member_centres,
            np.linalg.norm(self.points[members] - self.points[member_centres], axis=1),
        )
        return TreeLevel(self.points, centres, ends, radii)


def cosine_to_distance(cosine: float) -> float:
    """Convert a cosine similarity to the Euclidean distance between unit vectors."""
    return math.sqrt(2 - 2 * cosine)


def greedy_cover(points: np.ndarray, radius: float) -> Iterator[np.ndarray]:
    """Yield index groups within ``radius`` of their centre (the first index). Centres are over ``radius`` apart."""
    unassigned = np.ones(len(points), bool)
    for centre in range(len(points)):
        if unassigned[centre]:
            in_radius = unassigned[centre:] & (
                points[centre:] @ points[centre] >= 1 - radius**2 / 2
            )
            in_radius[0] = True
            unassigned[centre:] &= ~in_radius
            yield centre + np.flatnonzero(in_radius)


def compute_tree_layout(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the depth-first order of the points and, in that order, the level at which each becomes a centre."""
    leaves = []
    stack = [(np.arange(len(points)), 0, 0)]
    while stack:
        members, level, centre_level = stack.pop()
        if len(members) == 1:
            leaves.append((members[0], centre_level))
            continue
        is_last = level + 1 == _MAX_LEVEL
        children = (
            members[:, None]
            if is_last
            else [
                members[group] for group in greedy_cover(points[members], 2.0**-level)
            ]
        )
        stack.extend((child, level + 1, level + 1) for child in children[:0:-1])
        stack.append((children[0], level + 1, centre_level))
    order, levels = np.array(leaves).T
    return order, levels.astype(np.int8)


def find_similar_ranges(
    left: CoverTree, right: CoverTree, min_cosine: float
) -> Iterator[np.ndarray]:
    """Yield index range pairs covering each left/right point pair with similarity >= ``min_cosine`` exactly once.

    Each array has the shape (side, start or end, pair). The traversal descends the two trees alternately. A node pair
    is pruned if its minimum possible distance exceeds the threshold, and accepted without further expansion if its
    maximum possible distance is within the threshold.
    """
    trees = (left, right)
    nodes = [tree.nodes(0) for tree in trees]
    pairs = np.zeros((2, 1), np.int32)
    for level in range(1, _MAX_LEVEL + 1):
        for side, direction in ((0, 1), (1, -1)):
            if not pairs.size:
                return
            parents = nodes[side]
            children = trees[side].nodes(level)
            other_nodes = nodes[1 - side]
            needs_check = (children.ends[pairs[side]] < parents.ends[pairs[side]]) | (
                level == 1
            )
            pending = [pairs[:, ~needs_check]]
            for rows, columns, mask in _iter_child_pair_grids(
                parents, children, *pairs[::direction, needs_check]
            ):
                matched, unresolved = _judge(
                    children, rows, other_nodes, columns, mask, min_cosine
                )
                pending.append(unresolved[::direction])
                if matched.size:
                    yield matched[::direction]
            nodes[side], pairs = children, np.concatenate(pending, axis=1)


def _iter_child_pair_grids(
    parents: TreeLevel, children: TreeLevel, expanded: np.ndarray, partners: np.ndarray
) -> Iterator[tuple]:
    """Pair the children of each ``expanded`` node with its partner, yielding (rows, columns, candidate mask) grids.

    Adjacent nodes share most of their partners, so they are batched into a single matrix multiplication.
    """
    order = np.argsort(expanded, kind="stable")
    starts = np.flatnonzero(np.diff(expanded[order], prepend=-1))
    parent_of = parents.centres[
        np.searchsorted(parents.centres, children.centres, "right") - 1
    ]
    for batch in np.split(order, starts[::_NODES_PER_STEP])[1:]:
        (group, row), (columns, column) = _factorize_indices(
            expanded[batch]
        ), _factorize_indices(partners[batch])
        mask = np.zeros((len(group), len(columns)), bool)
        mask[row, column] = True
        child_indices = np.flatnonzero(np.isin(parent_of, group))
        step = max(_PAIRS_PER_STEP // len(columns), 1)
        for chunk in np.split(child_indices, range(step, len(child_indices), step)):
            yield children.centres[chunk], columns, mask[
                np.searchsorted(group, parent_of[chunk])
            ]


def _judge(
    row_nodes: TreeLevel,
    rows: np.ndarray,
    col_nodes: TreeLevel,
    columns: np.ndarray,
    mask: np.ndarray,
    min_cosine: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Classify the node pairs in ``mask``, returning the ranges of matched pairs and the centres of unresolved ones."""
    max_distance = cosine_to_distance(min_cosine)
    col_radii = col_nodes.radii[columns]
    row_bounds = max_distance + DISTANCE_EPSILON + row_nodes.radii[rows]
    # Keep pairs with cosine >= 1 - (row_bound + col_radius)^2 / 2. Two extra dimensions fold the sum into the matmul.
    col_vectors = np.column_stack(
        [col_nodes.points[columns], col_radii, col_radii**2 / 2]
    )
    scores = (
        np.column_stack([row_nodes.points[rows], row_bounds, np.ones(len(rows))])
        @ col_vectors.T
    )
    candidates = np.flatnonzero(mask & (scores >= 1 - row_bounds[:, None] ** 2 / 2))
    row, column = np.divmod(candidates, len(columns))
    pairs = np.array([rows[row], columns[column]], np.int32)
    col_radii = col_radii[column]
    ends = np.array([row_nodes.ends[rows][row], col_nodes.ends[columns][column]])
    cosines = scores.ravel()[candidates] - col_radii * (row_bounds[row] + col_radii / 2)
    upper_bounds = (
        np.sqrt(np.abs(2 - 2 * cosines))
        + row_nodes.radii[rows][row]
        + col_radii
        + DISTANCE_EPSILON
    )
    is_leaf_pair = (ends == pairs + 1).all(axis=0)
    is_match = np.where(
        is_leaf_pair, cosines >= min_cosine, upper_bounds <= max_distance
    )
    return np.stack([pairs[:, is_match], ends[:, is_match]], axis=1), pairs.compress(
        ~is_match & ~is_leaf_pair, axis=1
    )


def _factorize_indices(indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique indices and the position of each input index among them."""
    is_present = np.bincount(indices) > 0
    return np.flatnonzero(is_present), (np.cumsum(is_present) - 1)[indices]
