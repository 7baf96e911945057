"""Shared measure definitions that keep metrics consistent across reports."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, try_divide


def line_count_aggs() -> tuple[Column, Column]:
    """Return the ``line_count`` and ``reordered_lines`` aggregates. Null and unknown flags count as not reordered."""
    return count("*").alias("line_count"), count_if(col("reordered") == 1).alias(
        "reordered_lines"
    )


def first_count() -> Column:
    """Return the ``first_count`` aggregate: the number of lines that were added to the cart first."""
    return count_if(col("add_to_cart_order") == 1).alias("first_count")


def line_count_rollup_aggs() -> tuple[Column, Column]:
    """Return the aggregates that roll up :func:`line_count_aggs` to a coarser grain."""
    return total("line_count").alias("line_count"), total("reordered_lines").alias(
        "reordered_lines"
    )


def reorder_rate() -> Column:
    """Return the share of reordered lines from the :func:`line_count_aggs` columns, or null if there are no lines."""
    return try_divide("reordered_lines", "line_count").alias("reorder_rate")


def total(column: str) -> Column:
    """Sum a count column, returning 0 if it has no non-null values."""
    return coalesce(F.sum(column), lit(0))


def share(column: str, *partition_cols: str) -> Column:
    """Return each row's share of the partition total. Uses a window function, so it is meant for small summaries."""
    return try_divide(column, F.sum(column).over(Window.partitionBy(*partition_cols)))


def cumulative_share(
    column: str, order_by: Column | str, *partition_cols: str
) -> Column:
    """Return the running total as a share of the partition total. Also meant for small summaries."""
    window = Window.partitionBy(*partition_cols)
    return try_divide(
        F.sum(column).over(window.orderBy(order_by)), F.sum(column).over(window)
    )
