"""Skew-safe window columns and top-k queries that never process a large group in a single task."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from basketry.operators.skew import get_shuffle_partitions, split_large_groups
from basketry.sources.scratch import materialize

MAX_WINDOW_ROWS = 32_768


class _RunningSumSpec(NamedTuple):
    """The column names of a running sum and its group total, and the aggregate that computes one range's subtotal."""

    so_far: str
    total: str
    of_range: Column


def top_k_rows(
    rows: DataFrame, order: Sequence[Column | str], k: int, per: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rows, overall or per group, ranked in ``rank_no``.

    Spark applies the limit in each task before the shuffle, so a hot key shuffles at most ``k`` rows per task.
    """
    candidates = rows if per else rows.orderBy(*order).limit(k)
    rank = row_number().over(Window.partitionBy(*per).orderBy(*order))
    return candidates.withColumn("rank_no", rank).filter(col("rank_no") <= k)


def with_window_columns(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    running: Sequence[str] = (),
    neighbours: Sequence[str] = (),
    max_window_rows: int = MAX_WINDOW_ROWS,
) -> DataFrame:
    """Add window columns, partitioned by ``by`` and sorted by ascending ``order``, for groups of any size.

    Adds ``position`` (1-based) and ``group_size``; for each column c in ``running``, the sums ``running_c`` and
    ``total_c``, which treat null as 0; and for each c in ``neighbours``, the lag ``previous_c`` and lead ``next_c``.

    ``by`` must not be null and ``order`` must be unique within a group. Groups of up to ``max_window_rows`` rows use a
    standard window. Larger groups are range-partitioned, scanned in parallel and then corrected across ranges.
    ``rows`` is evaluated more than once, so it should be cheap to read.
    """
    if not by:
        single_group = rows.withColumn("_whole", lit(True))
        return with_window_columns(
            single_group, ["_whole"], order, running, neighbours, max_window_rows
        ).drop("_whole")
    small_groups, large_groups = split_large_groups(rows, by, max_window_rows)
    windowed = scan_small_groups(small_groups, by, order, running, neighbours)
    if large_groups is None:
        return windowed
    return windowed.unionByName(
        scan_large_groups(large_groups, by, order, running, neighbours)
    )


def scan_small_groups(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    running: Sequence[str],
    neighbours: Sequence[str],
) -> DataFrame:
    """Compute :func:`with_window_columns` with a standard window, for groups that are known to be small."""
    window = Window.partitionBy(*by).orderBy(*order)
    running_frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    columns = {
        "position": row_number().over(window).cast("bigint"),
        "group_size": count("*").over(full_frame),
    }
    for name in running:
        columns[f"running_{name}"] = F.sum(zeroifnull(name)).over(running_frame)
        columns[f"total_{name}"] = F.sum(zeroifnull(name)).over(full_frame)
    for name in neighbours:
        columns[f"previous_{name}"] = lag(name).over(window)
        columns[f"next_{name}"] = lead(name).over(window)
    return rows.withColumns(columns)


def scan_large_groups(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    running: Sequence[str],
    neighbours: Sequence[str],
) -> DataFrame:
    """Compute :func:`with_window_columns` over range partitions, for groups of any size."""
    # Range bounds come from a random sample, so materialize the result: both passes below must see the same ranges.
    num_partitions = get_shuffle_partitions(rows)
    partitioned = rows.repartitionByRange(num_partitions, *by, *order)
    ranges = materialize(partitioned.withColumn("_range", spark_partition_id()))
    range_key = [*by, "_range"]

    sum_specs = [_RunningSumSpec("position", "group_size", count("*"))]
    sum_specs += [
        _RunningSumSpec(f"running_{name}", f"total_{name}", F.sum(zeroifnull(name)))
        for name in running
    ]
    carry_overs = materialize(
        ranges.groupBy(*range_key).agg(
            _carried(by, order, sum_specs, neighbours).alias("_carried")
        )
    )

    carry_over = col("_carried")
    position = col("position")
    adjusted_columns = {}
    for running_name, total_name, _ in sum_specs:
        adjusted_columns[running_name] = carry_over[running_name] + col(running_name)
        adjusted_columns[total_name] = carry_over[total_name]
    for name in neighbours:
        for column, boundary in (
            (f"previous_{name}", lit(1)),
            (f"next_{name}", col("group_size")),
        ):
            adjusted_columns[column] = when(
                position == boundary, carry_over[column]
            ).otherwise(col(column))

    windowed = scan_small_groups(
        ranges.repartitionById(num_partitions, "_range"),
        range_key,
        order,
        running,
        neighbours,
    )
    return (
        windowed.join(carry_overs, range_key)
        .withColumns(adjusted_columns)
        .drop("_range", "_carried")
    )


def _carried(
    by: Sequence[str],
    order: Sequence[str],
    sum_specs: Sequence[_RunningSumSpec],
    neighbours: Sequence[str],
) -> Column:
    """Build a range's carry-over struct: running-sum offsets, group totals and lag/lead values from adjacent ranges."""
    window = Window.partitionBy(*by).orderBy("_range")
    preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    fields = []
    for running_name, total_name, range_subtotal in sum_specs:
        fields.append(
            zeroifnull(F.sum(range_subtotal).over(preceding_frame)).alias(running_name)
        )
        fields.append(F.sum(range_subtotal).over(full_frame).alias(total_name))
    for name in neighbours:
        fields.append(
            lag(max_by(name, struct(*order))).over(window).alias(f"previous_{name}")
        )
        fields.append(
            lead(min_by(name, struct(*order))).over(window).alias(f"next_{name}")
        )
    return struct(*fields)
