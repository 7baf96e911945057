"""Customer analytics: order frequency, value, retention and churn risk.

``line_totals``, ``buyer_totals`` and ``order_totals`` are optional precomputed aggregates (see
:mod:`basketry.operators.sales`) of the same lines and orders passed to a report. Supplying them avoids recomputation.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    floor,
    struct,
    try_divide,
    try_sum,
    when,
)

from basketry.functions.labels import user_segment
from basketry.functions.measures import (
    cumulative_share,
    reorder_rate,
    share,
    line_count_rollup_aggs,
)
from basketry.operators.ordering import MAX_WINDOW_ROWS
from basketry.operators.sales import (
    BuyerTotals,
    LineTotals,
    compute_line_measures,
    compute_order_totals,
    with_line_counts,
)
from basketry.operators.sequences import (
    build_basket_sequence,
    compute_basket_transitions,
    build_order_timeline,
    summarise_purchase_sequences,
    build_order_sequence,
    purchases,
)
from basketry.operators.skew import join_lookup, repartition_by_key
from basketry.operators.star import ORDER_GAP_COLUMN, dim_users
from basketry.sources.scratch import materialize


def customer_360(
    users: DataFrame,
    items: DataFrame,
    line_totals: LineTotals | None = None,
    buyer_totals: BuyerTotals | None = None,
) -> DataFrame:
    """Enrich the customer dimension with distinct products, line count, reorder rate and basket size."""
    measures = compute_line_measures(
        items, "user_id", totals=line_totals, buyers=buyer_totals
    )
    user_measures = measures.withColumnRenamed("products", "distinct_products")
    return users.join(user_measures, "user_id", "left").fillna(
        0, ["distinct_products", "line_count"]
    )


def segment_summary(
    orders: DataFrame, order_totals: DataFrame | None = None
) -> DataFrame:
    """Summarise customers, orders and mean order gap by frequency segment. The mean is over gaps, not customers."""
    users = (order_totals or compute_order_totals(orders)).filter(
        col("user_id").isNotNull()
    )
    segments = users.groupBy(user_segment(col("orders")).alias("user_segment")).agg(
        count("*").alias("user_count"),
        F.sum("orders").alias("order_count"),
        try_divide(F.sum("days"), F.sum("gaps")).alias("avg_days_between_orders"),
    )
    order_share = share("order_count").alias("order_share")
    return segments.select(
        "user_segment",
        "user_count",
        "order_count",
        order_share,
        "avg_days_between_orders",
    )


def churn_risk(orders: DataFrame, factor: float = 2.0) -> DataFrame:
    """Flag customers whose latest order gap exceeds ``factor`` times their earlier mean. Requires at least two gaps."""
    gaps = orders.select(
        "user_id", "order_number", "order_id", ORDER_GAP_COLUMN
    ).dropna()
    latest_gap = F.max(struct("order_number", "order_id", ORDER_GAP_COLUMN))[
        ORDER_GAP_COLUMN
    ]
    earlier_count = count("*") - 1
    # Use decimals where the values fit: rounding error from subtracting the latest gap from a float sum could flip a tie.
    decimal_gap, decimal_latest = (
        gap.try_cast("decimal(37, 20)") for gap in (col(ORDER_GAP_COLUMN), latest_gap)
    )
    decimal_days = when(
        count(decimal_gap) > earlier_count,
        try_sum(decimal_gap).try_cast("decimal(37, 20)") - decimal_latest,
    )
    earlier_days = coalesce(
        decimal_days.cast("double"), F.sum(ORDER_GAP_COLUMN) - latest_gap
    )
    earlier_avg = try_divide(earlier_days, earlier_count).alias("earlier_avg_gap")
    users = (
        gaps.groupBy("user_id")
        .agg(
            latest_gap.alias("latest_gap"),
            earlier_count.alias("earlier_gaps"),
            earlier_avg,
        )
        .dropna()
    )
    return users.withColumn(
        "at_risk", col("latest_gap") > factor * col("earlier_avg_gap")
    )


def customer_value_tiers(
    orders: DataFrame,
    lines: DataFrame,
    line_totals: LineTotals | None = None,
    order_totals: DataFrame | None = None,
) -> DataFrame:
    """Assign each customer a rank and decile by lifetime order line count.

    Ranks come from a histogram of line counts, which avoids a global sort of customers. n lines yield fewer than
    sqrt(2n) + 2 distinct counts, so the unpartitioned window stays small.
    """
    base_df, join_key = (
        (order_totals or compute_order_totals(orders), "user_id")
        if line_totals
        else (orders, "order_id")
    )
    users = materialize(
        with_line_counts(
            base_df.filter(col("user_id").isNotNull()), lines, line_totals, join_key
        )
        .groupBy("user_id")
        .agg(*line_count_rollup_aggs())
        .select("user_id", "line_count")
    )
    histogram = users.groupBy("line_count").agg(
        count("*").alias("users"), F.sum("line_count").alias("lines")
    )
    global_window = Window.partitionBy()
    cumulative_window = global_window.orderBy(desc("line_count"))
    higher_ranked_users = F.sum("users").over(cumulative_window) - col("users")
    tiers = histogram.select(
        "line_count",
        (higher_ranked_users + 1).alias("value_rank"),
        (floor(10 * higher_ranked_users / F.sum("users").over(global_window)) + 1)
        .cast("int")
        .alias("value_decile"),
        cumulative_share("lines", desc("line_count")).alias("cumulative_share"),
    )
    return users.join(materialize(tiers), "line_count").select(
        "user_id", *tiers.columns
    )


def retention_curve(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """For each nth order, return the customer count, the share who order again, the mean gap and the reorder rate."""
    sequence = build_order_sequence(
        with_line_counts(
            orders.select("order_id", "user_id", "order_number", ORDER_GAP_COLUMN),
            lines,
        )
    )
    curve = sequence.groupBy(col("position").alias("nth_order")).agg(
        count("*").alias("user_count"),
        (count_if(col("position") < col("group_size")) / count("*")).alias(
            "continue_rate"
        ),
        avg(ORDER_GAP_COLUMN).alias("avg_gap_days"),
        *line_count_rollup_aggs(),
    )
    return curve.select(
        "nth_order", "user_count", "continue_rate", "avg_gap_days", reorder_rate()
    )


def order_gap_distribution(orders: DataFrame) -> DataFrame:
    """Return the distribution of whole days between orders for each frequency segment."""
    histogram = (
        join_lookup(
            orders.dropna(subset=["user_id", ORDER_GAP_COLUMN]),
            dim_users(orders),
            "user_id",
        )
        .groupBy("user_segment", floor(ORDER_GAP_COLUMN).alias("gap_days"))
        .agg(count("*").alias("order_count"))
    )
    return histogram.withColumns(
        {
            "segment_share": share("order_count", "user_segment"),
            "cumulative_share": cumulative_share(
                "order_count", "gap_days", "user_segment"
            ),
        }
    )


def user_product_history(
    orders: DataFrame, lines: DataFrame, max_window_rows: int = MAX_WINDOW_ROWS
) -> DataFrame:
    """Return purchase frequency, recency and the longest streak of consecutive baskets per customer and product."""
    group_cols = ["user_id", "product_id", "user_orders"]

    def summarise(purchase_sequence: DataFrame) -> DataFrame:
        # Gaps and islands: nth_order - position counts the baskets without the product, so it is constant in a streak.
        streaks = purchase_sequence.groupBy(
            *group_cols, col("nth_order") - col("position")
        ).agg(count("*").alias("length"), F.max("nth_order").alias("last"))
        return streaks.groupBy(*group_cols).agg(
            F.sum("length").alias("order_count"),
            (F.sum("length") / col("user_orders")).alias("order_share"),
            F.min(col("last") - col("length") + 1).alias("first_seen"),
            F.max("last").alias("last_seen"),
            (col("user_orders") - F.max("last")).alias("orders_since"),
            F.max("length").alias("longest_streak"),
        )

    return summarise_purchase_sequences(
        lines, build_basket_sequence(orders, lines), summarise, (), max_window_rows
    ).drop("user_orders")


def basket_repeat_overlap(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Count the products kept, added and dropped in each basket compared with the customer's previous basket."""
    sequence = build_basket_sequence(orders, lines)
    in_previous = col("before")
    in_current = col("after")
    changes = (
        repartition_by_key(compute_basket_transitions(sequence, lines), "order_id")
        .groupBy("order_id")
        .agg(
            count_if(in_previous & in_current).cast("int").alias("kept"),
            count_if(~in_previous).cast("int").alias("added"),
            count_if(~in_current).cast("int").alias("dropped"),
            (count_if(in_previous & in_current) / count("*")).alias("overlap"),
        )
    )
    return sequence.select("order_id", "user_id", "previous_order_id").join(
        changes, "order_id"
    )


def replenishment_due(
    orders: DataFrame, lines: DataFrame, min_purchases: int = 3
) -> DataFrame:
    """Return regularly bought products that are past their mean purchase interval as of the customer's latest order."""
    purchase_stats = (
        purchases(lines)
        .join(build_order_timeline(orders), "order_id")
        .groupBy("user_id", "product_id")
        .agg(
            count_distinct("order_id").alias("purchase_count"),
            try_divide(
                F.max("day") - F.min("day"), count_distinct("order_id") - 1
            ).alias("usual_days"),
            (F.max("last_day") - F.max("day")).alias("days_since"),
        )
    )
    return purchase_stats.filter(
        (col("purchase_count") >= min_purchases)
        & (col("days_since") > col("usual_days"))
    )
