"""Key constraint checks that run before publishing, and data quality reports."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    date_sub,
    datediff,
    explode,
    greatest,
    inline,
    lead,
    lit,
    lower,
    min_by,
    percentile,
    rtrim,
    sequence,
    struct,
    when,
    zeroifnull,
)

from basketry.functions.labels import TEST, UNCATEGORISED, order_category_id
from basketry.functions.measures import cumulative_share, total
from basketry.operators.skew import join_lookup, repartition_by_key
from basketry.operators.star import ORDER_GAP_COLUMN
from basketry.schemas import LINEAGE_COLUMNS, LOADED_AT, SOURCE_FILE
from basketry.sources.scratch import materialize

MAX_REPORTED_KEYS = 5


class KeyViolationError(ValueError):
    """Raised when a table has null or duplicate keys."""


def require_unique_key(table_name: str, df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return ``df`` if ``key`` is non-null and unique. Otherwise raise with a sample of the violating keys."""
    key_counts = df.groupBy(*key).agg(count("*").alias("row_count"))
    violations = (
        key_counts.filter(any_null(key) | (col("row_count") > 1))
        .orderBy(*key)
        .take(MAX_REPORTED_KEYS)
    )
    if violations:
        raise KeyViolationError(
            f"{table_name} has null or repeated keys: {[row.asDict() for row in violations]}"
        )
    return df


def union_with_label(
    reports: Mapping[str, DataFrame], label_column: str = "table_name"
) -> DataFrame:
    """Union the reports by column name, prepending a column that identifies each row's source."""
    labelled = [
        df.select(lit(name).alias(label_column), "*") for name, df in reports.items()
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), labelled
    )


def load_summary(df: DataFrame) -> DataFrame:
    """Return the row count and earliest load time of each source file in a table."""
    return df.groupBy(col(SOURCE_FILE).alias("source_file_name")).agg(
        F.min(LOADED_AT).alias("loaded_at"), count("*").alias("row_count")
    )


def null_key_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows with a null key column, listing the affected columns in ``null_columns``."""
    null_columns = concat_ws(",", *(when(col(name).isNull(), name) for name in key))
    return df.filter(any_null(key)).withColumn("null_columns", null_columns)


def duplicate_key_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return duplicate keys. ``version_count`` is 1 for an exact redelivery and higher for conflicting rows."""
    versions = (
        df.dropna(subset=key)
        .groupBy(*(name for name in df.columns if name not in LINEAGE_COLUMNS))
        .count()
    )
    key_counts = versions.groupBy(*key).agg(
        F.sum("count").alias("row_count"), count("*").alias("version_count")
    )
    return key_counts.filter(col("row_count") > 1)


def profile_table(df: DataFrame) -> DataFrame:
    """Return each column's data type and exact row, non-null and distinct counts, computed in a single scan."""
    profiles = (
        struct(
            lit(name).alias("column_name"),
            lit(data_type).alias("data_type"),
            count("*").alias("row_count"),
            count(name).alias("non_null_count"),
            count_distinct(name).alias("distinct_count"),
        )
        for name, data_type in df.dtypes
    )
    return df.agg(array(*profiles).alias("profiles")).select(inline("profiles"))


def orphan_report(
    lines: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    departments: DataFrame,
    aisles: DataFrame,
) -> DataFrame:
    """Report orphaned IDs with the row count of each. Test orders are expected to have no lines."""

    def count_by_id(df: DataFrame, column: str) -> DataFrame:
        ids = df.select(col(column).alias("id_value")).dropna()
        return ids.groupBy("id_value").agg(count("*").alias("row_count"))

    def find_orphans(source: DataFrame, target: DataFrame, column: str) -> DataFrame:
        return count_by_id(source, column).join(
            count_by_id(target, column), "id_value", "left_anti"
        )

    violations = {
        "line_without_order": find_orphans(lines, orders, "order_id"),
        "line_without_product": find_orphans(lines, products, "product_id"),
        "product_without_aisle": find_orphans(products, aisles, "aisle_id"),
        "product_without_department": find_orphans(
            products, departments, "department_id"
        ),
        "order_without_lines": find_orphans(
            orders.filter(col("order_category_id") != TEST), lines, "order_id"
        ),
    }
    return union_with_label(violations, "problem")


def value_range_checks(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Count null and out-of-range values per load date and column."""
    header_rules = {
        "eval_set": order_category_id(col("eval_set")) != UNCATEGORISED,
        "order_number": col("order_number") >= 1,
        "order_dow": col("order_dow").between(0, 6),
        "order_hour_of_day": col("order_hour_of_day").between(0, 23),
        ORDER_GAP_COLUMN: col(ORDER_GAP_COLUMN) >= 0,
    }
    line_rules = {
        "add_to_cart_order": col("add_to_cart_order") >= 1,
        "reordered": col("reordered").isin(0, 1),
    }
    return check_values(headers, header_rules).unionByName(
        check_values(lines, line_rules)
    )


def check_values(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Apply per-column validation rules in a single pass, counting nulls and violations per load date."""
    results = (
        struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(col(name).isNull()).alias("null_count"),
            count_if(col(name).isNotNull() & ~rule).alias("invalid_count"),
        )
        for name, rule in rules.items()
    )
    daily_results = df.groupBy(col(LOADED_AT).cast("date").alias("load_date")).agg(
        array(*results).alias("results")
    )
    return daily_results.select("load_date", inline("results"))


def order_sequence_audit(orders: DataFrame) -> DataFrame:
    """Find customers whose orders are not numbered 1 to n, or whose order gap is misplaced.

    The gap since the prior order must be null on the first order and non-null on every later one.
    """
    order_number = col("order_number")
    has_misplaced_gap = ((order_number == 1) & col(ORDER_GAP_COLUMN).isNotNull()) | (
        (order_number > 1) & col(ORDER_GAP_COLUMN).isNull()
    )
    return _find_sequence_violations(
        orders, "user_id", order_number, has_misplaced_gap
    ).toDF(
        "user_id",
        "order_count",
        "unnumbered",
        "repeated_numbers",
        "missing_numbers",
        "misplaced_gaps",
    )


def cart_position_audit(lines: DataFrame) -> DataFrame:
    """Find orders whose cart positions are not exactly 1 to n, which suggests missing or duplicate lines."""
    violations = _find_sequence_violations(
        lines, "order_id", col("add_to_cart_order"), lit(False)
    ).drop("flagged")
    return violations.toDF(
        "order_id", "line_count", "unplaced", "repeated_positions", "missing_positions"
    )


def reorder_flag_audit(items: DataFrame) -> DataFrame:
    """Find lines whose ``reordered`` flag is null or inconsistent with the customer's order history."""
    key = ["user_id", "product_id"]
    selected = items.select("order_id", *key, "order_number", "reordered")
    lines = materialize(selected.dropna(subset=[*key, "order_number"]))
    first_purchases = lines.groupBy(*key).agg(
        F.min("order_number").alias("first_order_number")
    )
    expected_flag = (col("order_number") > col("first_order_number")).cast("tinyint")
    return (
        join_lookup(lines, first_purchases, key)
        .filter(~col("reordered").eqNullSafe(expected_flag))
        .select(
            "order_id",
            *key,
            "order_number",
            "first_order_number",
            "reordered",
            expected_flag.alias("expected_flag"),
        )
    )


def late_line_report(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Report the distribution of the lag in days between loading an order's first header and loading its lines.

    The lag is negative for lines loaded before the header, and null for lines without a header.
    """
    load_date = col(LOADED_AT).cast("date")
    line_loads = lines.groupBy("order_id", load_date.alias("line_date")).count()
    first_headers = headers.groupBy("order_id").agg(
        F.min(load_date).alias("header_date")
    )
    lag_counts = (
        line_loads.join(first_headers, "order_id", "left")
        .groupBy(datediff("line_date", "header_date").alias("lag_days"))
        .agg(
            F.sum("count").alias("line_count"),
            count_distinct("order_id").alias("order_count"),
        )
        .withColumn("has_header", col("lag_days").isNotNull())
    )
    running_share = when(
        col("has_header"), cumulative_share("line_count", "lag_days", "has_header")
    )
    return lag_counts.withColumn("cumulative_share", running_share).drop("has_header")


def load_volumes(
    df: DataFrame, history_days: int = 14, factor: float = 2.0
) -> DataFrame:
    """Compare each calendar day's row count, from the first load to the last, with the trailing median.

    ``status`` is 'missing' for a day without rows, 'low' or 'high' if it is off by more than ``factor``, else 'normal'.
    """
    daily_counts = df.groupBy(col(LOADED_AT).cast("date").alias("day")).count()
    end_date = coalesce(date_sub(lead("day").over(Window.orderBy("day")), 1), "day")
    date_spine = daily_counts.withColumn("until", end_date).withColumn(
        "load_date", explode(sequence("day", "until"))
    )
    row_count = when(col("load_date") == col("day"), col("count")).otherwise(0)
    baseline = percentile(row_count, 0.5).over(
        Window.orderBy("load_date").rowsBetween(-history_days, -1)
    )
    status = (
        when(row_count == 0, "missing")
        .when(row_count * factor < baseline, "low")
        .when(row_count > baseline * factor, "high")
    )
    return date_spine.select(
        "load_date",
        row_count.alias("row_count"),
        baseline.alias("usual_rows"),
        status.otherwise("normal").alias("status"),
    )


def ambiguous_product_names(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Find products with duplicate names, which break lookups by name. ``main_product_id`` is the best-selling one."""
    sales = lines.groupBy("product_id").agg(count("*").alias("line_count"))
    normalized_products = materialize(
        products.select(
            "product_id", "product_name", lower(rtrim("product_name")).alias("name")
        )
        .join(sales, "product_id", "left")
        .fillna(0, ["line_count"])
    )
    name_counts = normalized_products.groupBy("name").agg(
        count("*").alias("namesakes"),
        min_by("product_id", struct(-col("line_count"), "product_id")).alias(
            "main_product_id"
        ),
    )
    return join_lookup(
        normalized_products, name_counts.filter(col("namesakes") > 1), "name"
    ).drop("name")


def any_null(columns: Sequence[str]) -> Column:
    """Return a predicate that is true when any of the columns is null."""
    return reduce(or_, (col(name).isNull() for name in columns))


def _find_sequence_violations(
    df: DataFrame, key: str, sequence_number: Column, is_flagged: Column
) -> DataFrame:
    """Find groups whose sequence numbers are not exactly 1 to n, or that have flagged rows, using only aggregates."""
    numbered = df.filter(col(key).isNotNull()).withColumn(
        "number", when(sequence_number >= 1, sequence_number)
    )
    number_counts = (
        repartition_by_key(numbered, key, "number")
        .groupBy(key, "number")
        .agg(count("*").alias("rows"), count_if(is_flagged).alias("flagged"))
    )
    has_number = col("number").isNotNull()
    group_stats = number_counts.groupBy(key).agg(
        total("rows").alias("rows"),
        F.sum(when(has_number, 0).otherwise(col("rows"))).alias("unnumbered"),
        F.sum(when(has_number, col("rows") - 1).otherwise(0)).alias("repeated"),
        (zeroifnull(F.max("number")) - count("number")).alias("missing"),
        total("flagged").alias("flagged"),
    )
    return group_stats.filter(
        greatest("unnumbered", "repeated", "missing", "flagged") > 0
    )
