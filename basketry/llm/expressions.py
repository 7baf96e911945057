"""Column expressions that are not built into Spark SQL."""

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    cbrt,
    concat,
    element_at,
    exp,
    lit,
    sequence,
    size,
    sqrt,
    transform,
    when,
)

_PREFIX_SUM_BLOCK_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. A ``select`` alias could be inlined into a loop over an array."""
    return transform(F.array(value), lambda bound_value: body(bound_value))[0]


def prefix_sums(values: Column) -> Column:
    """Return an integer array's prefix sums, starting with 0. Works in blocks because each append copies the array."""

    def append_sum(acc: Column, value: Column) -> Column:
        return array_append(acc, element_at(acc, -1) + value)

    def sum_in_blocks(array: Column) -> Column:
        def append_block(acc: Column, start: Column) -> Column:
            block_sums = aggregate(
                F.slice(array, start + 1, _PREFIX_SUM_BLOCK_SIZE),
                F.slice(acc, -1, 1),
                append_sum,
            )
            return concat(acc, F.slice(block_sums, 2, _PREFIX_SUM_BLOCK_SIZE))

        starts = sequence(lit(0), size(array), lit(_PREFIX_SUM_BLOCK_SIZE))
        return aggregate(starts, F.array(lit(0)).cast("array<int>"), append_block)

    return let(values, sum_in_blocks)


def normal_tail(z: Column) -> Column:
    """Approximate the standard normal survival function at ``z`` to within 0.3% (Börjesson and Sundberg, 1979)."""

    def survival_function(x: Column) -> Column:
        tail_probability = (
            exp(-x * x / 2)
            / math.sqrt(2 * math.pi)
            / (0.661 * F.abs(x) + 0.339 * sqrt(x * x + 5.51))
        )
        return when(x >= 0, tail_probability).otherwise(1 - tail_probability)

    return let(z, survival_function)


def chi_squared_tail(statistic: Column, degrees_of_freedom: Column) -> Column:
    """Approximate the chi-squared survival function at ``statistic`` with the Wilson-Hilferty transformation."""
    variance = 2 / (9 * degrees_of_freedom)
    return normal_tail(
        (cbrt(statistic / degrees_of_freedom) - 1 + variance) / sqrt(variance)
    )
