"""Exact near-duplicate clustering of embeddings, using a dual-tree traversal of a cover tree.

The upper levels of the tree are stored as DataFrames. Their nodes, the *cells*, are split until they fit in a task, and
candidate cell pairs are refined by joins and pruned by their radii. Below that, each block of a cell has its own tree,
and tasks traverse the two trees of each remaining block pair. Blocks are grouped into *panels*, and a task handles all
pairs between two panels, so a block is shuffled once per panel it is compared with rather than once per block.

At every level, fully linked node pairs are counted without being expanded, so a cluster of duplicates takes linear
time regardless of its size. Vectors with no cluster structure cannot be pruned and cost one matrix multiplication per
block pair.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    forall,
    inline,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    spark_partition_id,
    sqrt,
    struct,
    substring_index,
    xxhash64,
    zip_with,
)

from basketry.llm.cover_tree import (
    DISTANCE_EPSILON,
    CoverTree,
    compute_tree_layout,
    cosine_to_distance,
    greedy_cover,
    find_similar_ranges,
)
from basketry.llm.forest import UnionFind
from basketry.llm.frames import Columns, map_groups
from basketry.operators.graph import connected_components
from basketry.operators.skew import join_salted_by_column, repartition_by_key
from basketry.sources.scratch import materialize

# Neither limit affects the result. A point not covered by any child is assigned to the nearest one, and a cell that is
# still oversized after the last split is divided into blocks like any other.
_MAX_CHILDREN = 256
_MAX_SPLITS = 12

# Approximate maximum number of vector components per panel. Panels are smaller if cores would otherwise be idle.
_PANEL_COMPONENTS = 2**22
_TASKS_PER_CORE = 3


def find_embedding_duplicates(
    embeddings: DataFrame, min_cosine: float = 0.9, block_size: int = 4096
) -> DataFrame:
    """Cluster ``vec_id, embedding`` rows into near-duplicates and return ``vec_id, n_links, component_id, kept``.

    Two vectors are linked if their cosine similarity, in double precision, is at least ``min_cosine``. ``n_links`` is a
    vector's link count, ``component_id`` is the smallest id in its connected component, and ``kept`` flags that id.

    A vector that is null, empty or zero, or has a null or non-finite component, has no links. Vectors of different
    lengths are never linked. Rows with a null id are dropped, and duplicate ids are reduced to their maximum vector.
    Empty input returns no rows.
    """
    if not -1 <= min_cosine < 1 - DISTANCE_EPSILON:
        raise ValueError("min_cosine must be from -1 to below 1")
    rows = embeddings.select(col("vec_id").cast("long"), "embedding").dropna(
        subset=["vec_id"]
    )
    vectors = materialize(
        rows.groupBy("vec_id").agg(F.max("embedding").alias("vector"))
    )
    is_valid = forall("vector", lambda x: F.abs(x) < math.inf) & exists(
        "vector", lambda x: x != 0
    )
    points, cells, pairs = _build_cell_index(
        vectors.filter(is_valid), cosine_to_distance(min_cosine), block_size
    )

    indexed_points = materialize(
        join_salted_by_column(
            points, cells.select("cell", "size", "first_id"), "cell", "vec_id"
        )
    )
    comparisons = _plan_block_comparisons(
        _assign_blocks_to_panels(cells, block_size), pairs.filter(~col("is_whole"))
    )
    block_matches = _compare_blocks(indexed_points, comparisons, min_cosine, block_size)
    all_matches = materialize(
        block_matches.union(
            _count_fully_linked_matches(indexed_points, pairs.filter("is_whole"))
        )
    )

    match_counts = all_matches.groupBy("vec_id").agg(F.sum("matches").alias("matches"))
    edges = (
        all_matches.select(col("vec_id").alias("a"), col("root").alias("b"))
        .filter("a != b")
        .distinct()
    )
    components = connected_components(materialize(edges)).toDF("vec_id", "component")
    component_id = coalesce("component", "vec_id")
    return (
        vectors.join(match_counts, "vec_id", "left")
        .join(components, "vec_id", "left")
        .select(
            "vec_id",
            coalesce(col("matches") - 1, lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            (component_id == col("vec_id")).alias("kept"),
        )
    )


def _build_cell_index(
    vectors: DataFrame, reach: float, block_size: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the points with their assigned cell, the cells, and the ordered cell pairs that may contain links."""
    points = vectors.withColumn("cell", F.size("vector").cast("string"))
    cell_aggs = [count("*").alias("size"), F.min("vec_id").alias("first_id")]
    root_aggs = [
        F.min("vec_id").alias("centre_id"),
        lit(None).cast("array<double>").alias("centre"),
    ]
    cells = materialize(
        points.groupBy("cell").agg(*cell_aggs, lit(2.0).alias("radius"), *root_aggs)
    )
    pairs = cells.select(
        _cell_summary_struct("a"),
        _cell_summary_struct("b"),
        lit(False).alias("is_whole"),
    )

    needs_split = (col("size") > 2 * block_size) & (
        2 * col("radius") + DISTANCE_EPSILON > reach
    )
    for _ in range(_MAX_SPLITS):
        cells_to_split = cells.filter(needs_split)
        if cells_to_split.isEmpty():
            break
        joined = join_salted_by_column(
            points,
            cells_to_split.select("cell", "size", "first_id", "centre_id"),
            "cell",
            "vec_id",
            "left",
        )
        centres, reassigned = _split_cells(
            joined.filter(isnotnull("size")), reach, block_size
        )
        points = materialize(
            joined.filter(isnull("size"))
            .select(points.columns)
            .union(reassigned.select(points.columns))
        )
        children = (
            reassigned.groupBy("cell")
            .agg(*cell_aggs, F.max("distance").alias("radius"))
            .join(centres, "cell")
        )
        unsplit = cells.filter(~needs_split).withColumn("parent", col("cell"))
        cells = materialize(unsplit.union(children.select(unsplit.columns)))
        pairs = materialize(_refine_cell_pairs(pairs, cells, reach))
    return points, cells, pairs


def _split_cells(
    points: DataFrame, reach: float, block_size: int
) -> tuple[DataFrame, DataFrame]:
    """Select each cell's child centres from a sample of about one block, and assign every point to the nearest."""
    is_always_sampled = (col("vec_id") == col("centre_id")) | (
        col("vec_id") == col("first_id")
    )
    sample = points.filter(
        is_always_sampled | (pmod(xxhash64("vec_id", "cell"), col("size")) < block_size)
    )
    select_centres = partial(_select_child_centres, reach=reach, block_size=block_size)
    schema = "parent string, parent_size long, cell string, centre_id long, centre array<double>, within double"
    centres = materialize(map_groups(sample, ["cell"], select_centres, schema))

    members = points.select(
        col("cell").alias("parent"), _assign_block_no(block_size), "vec_id", "vector"
    )
    replicated_centres = centres.withColumn(
        "block_no", _explode_block_nos(col("parent_size"), block_size)
    )
    combined = repartition_by_key(
        members.unionByName(replicated_centres, allowMissingColumns=True),
        "parent",
        "block_no",
    )
    schema = (
        f"vec_id long, vector {_get_vector_type(points)}, cell string, distance double"
    )
    return centres, materialize(
        map_groups(combined, ["parent", "block_no"], _assign_to_child_cells, schema)
    )


def _select_child_centres(sample: pa.Table, reach: float, block_size: int) -> Columns:
    """Select child centres by greedily covering the sample at half its radius, starting from the cell's own centre.

    A centre with a dense neighbourhood gets an extra *core* child, which only accepts points ``within`` half of the
    distance threshold ``reach``. This excludes outliers, so the core's points are guaranteed to be fully linked.
    """
    parent, size, centre_id = (
        sample[name][0].as_py() for name in ("cell", "size", "centre_id")
    )
    ids = sample["vec_id"].to_numpy()
    order = np.lexsort([ids, ids != centre_id])
    ids = ids[order]
    points = _to_unit_vectors(sample["vector"])[order]
    core_radius = reach / 2 - DISTANCE_EPSILON
    radius = max(np.linalg.norm(points - points[0], axis=1).max() / 2, core_radius)
    first, *rest = greedy_cover(points, radius)
    groups = [first, *sorted(rest, key=len, reverse=True)]

    children = []
    for centre, *_ in islice(
        groups, min(math.ceil(1.3 * size / block_size), _MAX_CHILDREN)
    ):
        core_fraction = np.mean(
            np.linalg.norm(points - points[centre], axis=1) <= core_radius
        )
        has_dense_core = (core_fraction - 1 / len(points)) * size > block_size / 2
        for max_distance in [core_radius, math.inf] if has_dense_core else [math.inf]:
            children.append(
                (
                    parent,
                    size,
                    f"{parent}/{len(children)}",
                    ids[centre],
                    points[centre],
                    max_distance,
                )
            )
    return list(zip(*children, strict=True))


def _assign_to_child_cells(group: pa.Table) -> Columns:
    is_member = pc.is_valid(group["vec_id"])
    members = group.filter(is_member).combine_chunks().to_batches()[0]
    children = group.filter(pc.invert(is_member)).sort_by("cell")
    points = _to_unit_vectors(members["vector"])
    centres = _to_unit_vectors(children["centre"])
    distances = np.sqrt(np.abs(2 - 2 * points @ centres.T))
    max_distances = children["within"].to_numpy()
    # Break ties in favour of the core child over the unbounded child with the same centre.
    nearest = np.where(
        distances <= max_distances,
        distances - DISTANCE_EPSILON * np.isfinite(max_distances),
        np.inf,
    ).argmin(axis=1)
    cells = children["cell"].take(nearest).combine_chunks()
    return (
        members["vec_id"],
        members["vector"],
        cells,
        distances[np.arange(len(points)), nearest],
    )


def _refine_cell_pairs(pairs: DataFrame, cells: DataFrame, reach: float) -> DataFrame:
    """Replace each cell pair with the pairs of its children that are close enough to contain a link."""
    parent_pairs = pairs.select(
        col("a.cell").alias("left"), col("b.cell").alias("right")
    )
    left_cells, right_cells = (
        cells.select(col("parent"), struct("*")) for _ in range(2)
    )
    child_pairs = repartition_by_key(
        parent_pairs.join(left_cells.toDF("left", "a"), "left"), "a.cell"
    ).join(right_cells.toDF("right", "b"), "right")
    squared_diffs = zip_with("a.centre", "b.centre", lambda x, y: (x - y) * (x - y))
    centre_distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    radius_sum = col("a.radius") + col("b.radius") + DISTANCE_EPSILON
    candidates = child_pairs.filter(centre_distance - radius_sum <= reach)
    return candidates.select(
        _cell_summary_struct("a", "a."),
        _cell_summary_struct("b", "b."),
        (centre_distance + radius_sum <= reach).alias("is_whole"),
    )


def _count_fully_linked_matches(points: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return ``vec_id, matches, root`` for the cell pairs in which every point is linked to every other."""
    totals = pairs.groupBy(col("a.cell")).agg(F.sum("b.size").alias("matches"))
    members = join_salted_by_column(points, totals, "cell", "vec_id").select(
        "vec_id", "matches", col("first_id").alias("root")
    )
    return members.union(
        pairs.select("a.first_id", lit(0), col("b.first_id").alias("root"))
    )


def _assign_blocks_to_panels(cells: DataFrame, block_size: int) -> DataFrame:
    """Return ``cell, block_no, block_id, panel`` for every block. Cell names start with the vector dimension."""
    dimensions = substring_index("cell", "/", 1).cast("long")
    n_components = cells.agg(F.sum(col("size") * dimensions)).first()[0] or 0
    n_tasks = _TASKS_PER_CORE * cells.sparkSession.sparkContext.defaultParallelism
    n_panels = max(math.ceil(n_components / _PANEL_COMPONENTS), math.isqrt(2 * n_tasks))
    blocks = cells.sortWithinPartitions("size", "cell").withColumn(
        "block_no", _explode_block_nos(col("size"), block_size)
    )
    blocks_with_ids = blocks.select(
        "cell", "block_no", monotonically_increasing_id().alias("block_id")
    )
    round_robin_panel = pmod(
        col("block_id") + F.hash(spark_partition_id()), lit(n_panels)
    )
    return materialize(blocks_with_ids.withColumn("panel", round_robin_panel))


def _plan_block_comparisons(blocks: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return ``panels, cell, block_no, block_id, partners``, with one row per block and task that needs it.

    ``partners`` lists the blocks to compare it with in that task. Each pair is listed under the lower block id only.
    """
    left_blocks, right_blocks = (blocks.select("cell", struct("*")) for _ in range(2))
    cell_pairs = pairs.select(col("a.cell").alias("left"), col("b.cell").alias("right"))
    left_expanded = repartition_by_key(
        cell_pairs.join(left_blocks.toDF("left", "a"), "left"), "a.block_id"
    )
    block_pairs = left_expanded.join(right_blocks.toDF("right", "b"), "right").filter(
        col("a.block_id") <= col("b.block_id")
    )
    panels = sort_array(array("a.panel", "b.panel")).cast("string").alias("panels")
    pair_sides = array(
        col("a").withField("partner", col("b.block_id")),
        col("b").withField("partner", lit(None)),
    )
    task_blocks = block_pairs.select(panels, inline(pair_sides))
    return task_blocks.groupBy("panels", "cell", "block_no", "block_id").agg(
        collect_list("partner").alias("partners")
    )


def _compare_blocks(
    points: DataFrame, comparisons: DataFrame, min_cosine: float, block_size: int
) -> DataFrame:
    """Run the planned block comparisons for each panel pair and return ``vec_id, matches, root``."""
    schema = f"cell string, block_no long, ids array<long>, levels array<byte>, vectors array<{_get_vector_type(points)}>"
    points_by_block = repartition_by_key(
        points.select("cell", _assign_block_no(block_size), "vec_id", "vector"),
        "cell",
        "block_no",
    )
    blocks = map_groups(points_by_block, ["cell", "block_no"], _build_tree, schema)
    task_blocks = repartition_by_key(
        blocks.hint("merge").join(comparisons, ["cell", "block_no"]), "panels"
    )
    compare = partial(_compare_panels, min_cosine=min_cosine)
    return map_groups(
        task_blocks, ["panels"], compare, "vec_id long, matches long, root long"
    )


def _build_tree(block: pa.Table) -> Columns:
    block = block.sort_by("vec_id")
    order, levels = compute_tree_layout(_to_unit_vectors(block["vector"]))
    cell, block_no, ids, vectors = (
        column.take(order).combine_chunks() for column in block.columns
    )
    return (
        cell[:1],
        block_no[:1],
        *(
            pa.ListArray.from_arrays([0, len(ids)], values)
            for values in (ids, levels, vectors)
        ),
    )


def _compare_panels(blocks: pa.Table, min_cosine: float) -> Columns:
    """Return the id, match count and local component root of each point with a match in the compared blocks."""
    trees = list(_deserialize_trees(blocks))
    ids = pc.list_flatten(blocks["ids"]).to_numpy()
    offsets = np.cumsum([0, *(len(tree.points) for tree in trees)])
    match_deltas = np.zeros(len(ids) + 1, int)
    link_deltas = np.zeros(len(ids) + 1, int)
    union_find = UnionFind(len(ids))
    for left, right in _iter_block_pair_indices(blocks):
        for ranges in find_similar_ranges(trees[left], trees[right], min_cosine):
            starts, ends = (ranges + offsets[[left, right], None, None]).swapaxes(0, 1)
            union_find.link(*starts)
            # Comparing a block with itself already yields every pair in both directions.
            for side in range(1 if left == right else 2):
                _add_to_ranges(
                    match_deltas,
                    starts[side],
                    ends[side],
                    ends[1 - side] - starts[1 - side],
                )
            _add_to_ranges(link_deltas, starts.ravel() + 1, ends.ravel(), 1)
    linked_to_previous = np.flatnonzero(np.cumsum(link_deltas))
    union_find.link(linked_to_previous, linked_to_previous - 1)
    match_counts = np.cumsum(match_deltas)
    matched = np.flatnonzero(match_counts)
    return ids[matched], match_counts[matched], ids[union_find.roots[matched]]


def _iter_block_pair_indices(blocks: pa.Table) -> Iterator[tuple[int, int]]:
    """Yield the row indices of each block pair to compare. Empty blocks have no row and are skipped."""
    row_by_block_id = {
        block_id: row for row, block_id in enumerate(blocks["block_id"].to_pylist())
    }
    for row, partners in enumerate(blocks["partners"].to_pylist()):
        yield from (
            (row, row_by_block_id[partner])
            for partner in partners
            if partner in row_by_block_id
        )


def _deserialize_trees(blocks: pa.Table) -> Iterator[CoverTree]:
    for vectors, levels in zip(blocks["vectors"], blocks["levels"], strict=True):
        yield CoverTree(_to_unit_vectors(vectors.values), levels.values.to_numpy())


def _add_to_ranges(
    deltas: np.ndarray, starts: np.ndarray, ends: np.ndarray, amounts: np.ndarray | int
) -> None:
    """Add ``amounts`` to each ``[start, end)`` range by updating the difference array ``deltas`` in place."""
    np.add.at(deltas, starts, amounts)
    np.subtract.at(deltas, ends, amounts)


def _to_unit_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    points = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    points /= np.abs(points).max(axis=1, keepdims=True)
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def _cell_summary_struct(name: str, prefix: str = "") -> Column:
    return struct(*(prefix + field for field in ("cell", "size", "first_id"))).alias(
        name
    )


def _assign_block_no(block_size: int) -> Column:
    return pmod(xxhash64("vec_id"), ceil(col("size") / block_size)).alias("block_no")


def _explode_block_nos(size: Column, block_size: int) -> Column:
    return explode(sequence(lit(0), ceil(size / block_size) - 1))


def _get_vector_type(points: DataFrame) -> str:
    return points.schema["vector"].dataType.simpleString()
