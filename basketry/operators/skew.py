"""Utilities for skewed data, where a hot key such as a guest account or a best seller dominates a table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from basketry.session import (
    get_initial_partitions,
    create_local_df,
    enable_skew_join_optimization,
)
from basketry.sources.scratch import materialize

# Limits for broadcast hints: the number of large-group keys, and the number of rows in a narrow lookup table.
MAX_BROADCAST_KEYS = 10_000
MAX_BROADCAST_ROWS = 500_000

NUM_SALTS = 64
TILE_WIDTH = 512


def join_lookup(
    rows: DataFrame, lookup: DataFrame, key: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a computed lookup so that adaptive query execution (AQE) can split hot keys in ``rows``.

    Spark splits a skewed join only if both sides come directly from a shuffle. A lookup that was just aggregated by the
    join key would keep its partitioning and send the hot key to a single task. Wrapping the key in a no-op expression
    forces a new shuffle, which also provides size statistics, so that a small lookup is broadcast instead.
    """
    enable_skew_join_optimization(rows.sparkSession)
    join_keys = [key] if isinstance(key, str) else list(key)
    return rows.join(
        lookup.withColumns({name: greatest(name, name) for name in join_keys}),
        join_keys,
        how,
    )


def join_salted(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join ``rows`` to a narrow lookup, handling skew without relying on adaptive query execution.

    The lookup is counted, and broadcast if it has at most ``max_broadcast_rows`` rows. Otherwise it is replicated once
    per salt, and the rows of each key are distributed across the salts.
    """
    if lookup.count() <= max_broadcast_rows:
        return rows.join(broadcast(lookup), key, how)
    salted = rows.withColumn("_salt", pmod(F.hash(*rows.columns), lit(NUM_SALTS)))
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), lit(NUM_SALTS - 1)))
    )
    return salted.join(replicated_lookup.hint("merge"), [key, "_salt"], how).drop(
        "_salt"
    )


def join_salted_by_column(
    rows: DataFrame, lookup: DataFrame, key: str, salt_col: str, how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a lookup of any size, salting by a hash of ``salt_col`` to spread each key across all tasks.

    A lookup row is replicated only for the salts that occur with its key, so rare keys add no overhead. ``how`` must be
    an inner or left join. ``rows`` is evaluated twice, so it should be cheap to read.
    """
    salted = rows.withColumn(
        "_salt", pmod(xxhash64(salt_col), lit(4 * get_shuffle_partitions(rows)))
    )
    replicated_lookup = salted.select(key, "_salt").distinct().join(lookup, key)
    return salted.join(replicated_lookup, [key, "_salt"], how).drop("_salt")


def join_many_to_many(
    left: DataFrame, right: DataFrame, key: Sequence[str], width: int = TILE_WIDTH
) -> DataFrame:
    """Inner join on keys that may have many rows on both sides, which skews the output even if the input is balanced.

    The cross product for such a key is split into tiles of about ``width`` by ``width`` rows, each of which can run in
    a different task. Both sides are evaluated twice, so they should be cheap to read.
    """
    key = list(key)

    def count_tiles(df: DataFrame, axis: str) -> DataFrame:
        return (
            df.groupBy(*key)
            .agg(ceil(count("*") / width).alias(axis))
            .filter(col(axis) > 1)
        )

    tile_counts = materialize(
        count_tiles(left, "_row").join(count_tiles(right, "_column"), key, "full")
    )
    tile_key = [*key, "_row", "_column"]

    def assign_tiles(df: DataFrame, hash_axis: str, replicate_axis: str) -> DataFrame:
        tiled = (
            df.join(tile_counts, key, "left")
            .fillna(1, [hash_axis, replicate_axis])
            .withColumn(hash_axis, pmod(xxhash64(*df.columns), hash_axis))
            .withColumn(
                replicate_axis, explode(sequence(lit(0), col(replicate_axis) - 1))
            )
        )
        return repartition_by_key(tiled, *tile_key)

    return (
        assign_tiles(left, "_row", "_column")
        .join(assign_tiles(right, "_column", "_row"), tile_key)
        .drop("_row", "_column")
    )


def split_large_groups(
    rows: DataFrame, key: Sequence[str], max_group_size: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``rows`` into groups of at most ``max_group_size`` rows and larger groups (None if there are none).

    Keys must not be null. ``rows`` is evaluated more than once, so it should be cheap to read.
    """
    return split_by_keys(
        rows,
        rows.groupBy(*key).count().filter(col("count") > max_group_size).select(*key),
    )


def split_by_keys(
    rows: DataFrame, large_keys: DataFrame
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``rows`` like :func:`split_large_groups`, using precomputed ``large_keys``."""
    key = large_keys.columns
    collected_keys = large_keys.orderBy(*key).take(MAX_BROADCAST_KEYS + 1)
    if not collected_keys:
        return rows, None
    if len(collected_keys) <= MAX_BROADCAST_KEYS:
        large_keys = broadcast(
            create_local_df(rows.sparkSession, collected_keys, large_keys.schema)
        )
    else:
        large_keys = materialize(large_keys)
    return rows.join(large_keys, key, "left_anti"), rows.join(
        large_keys, key, "left_semi"
    )


def repartition_by_key(rows: DataFrame, *key: str) -> DataFrame:
    """Repartition by key into a number of partitions that scales with table size and is never coalesced.

    Use this before a step that multiplies rows, or before grouping by a high-cardinality key. Otherwise Spark sizes the
    tasks by their compressed input and, for the grouping, holds nearly every input row in a hash table.
    """
    return rows.repartition(get_shuffle_partitions(rows), *key)


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's initial number of shuffle partitions, before adaptive query execution coalesces them."""
    return get_initial_partitions(rows.sparkSession)
