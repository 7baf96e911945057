"""Predict which customers will lapse, meaning a long period of inactivity after an order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, least, lit, log1p, try_divide

from basketry.models.classifier import fit_classifier, is_holdout_user
from basketry.operators.sequences import build_order_sequence
from basketry.operators.star import ORDER_GAP_COLUMN
from basketry.sources.scratch import materialize

LAPSE_DAYS = 30
FEATURES = (
    "has_gaps",
    "evidence",
    "usual_gap",
    "weighted_usual_gap",
    "weighted_log_gap",
    "lapse_rate",
    "last_gap",
)


def build_lapse_examples(
    orders: DataFrame, lapse_days: float = LAPSE_DAYS
) -> DataFrame:
    """Return one row per order with features of the order gaps so far. ``label`` is 1 if the next gap is a lapse."""
    gap = col(ORDER_GAP_COLUMN)
    flags = (
        gap.isNotNull().cast("int").alias("gaps"),
        (gap >= lapse_days).cast("int").alias("lapses"),
    )
    order_gaps = orders.select(
        "order_id", "user_id", "order_number", gap.alias("days"), *flags
    )
    sequence = build_order_sequence(
        order_gaps, running=["days", "gaps", "lapses"], neighbours=["days"]
    )

    def normalize_gap(days: Column) -> Column:
        return least(greatest(days / lapse_days, lit(0.0)), lit(2.0))

    gap_count = col("running_gaps")
    avg_gap = try_divide("running_days", gap_count)
    # A mean over many gaps is more reliable than a mean over one, so also include it weighted by sample size.
    shrinkage_weight = gap_count / (gap_count + 2)
    return sequence.select(
        "order_id",
        "user_id",
        col("group_size").alias("user_examples"),
        avg_gap.alias("avg_gap_so_far"),
        (col("next_days") >= lapse_days).cast("int").alias("label"),
        (gap_count > 0).cast("double").alias("has_gaps"),
        shrinkage_weight.alias("evidence"),
        normalize_gap(avg_gap).alias("usual_gap"),
        (shrinkage_weight * normalize_gap(avg_gap)).alias("weighted_usual_gap"),
        (shrinkage_weight * log1p(lapse_days * normalize_gap(avg_gap))).alias(
            "weighted_log_gap"
        ),
        (col("running_lapses") / (gap_count + 2)).alias("lapse_rate"),
        normalize_gap(col("days")).alias("last_gap"),
    )


def predict_lapse_scores(
    orders: DataFrame,
    lapse_days: float = LAPSE_DAYS,
    max_user_weight: int | None = None,
) -> DataFrame:
    """Return each order's probability of being followed by a lapse, from a model trained without holdout customers.

    A customer's latest order has no label yet; its probability is the customer's current lapse risk.
    """
    examples = materialize(
        build_lapse_examples(orders, lapse_days).withColumn(
            "held_out", is_holdout_user(col("user_id"))
        )
    )
    model = fit_classifier(
        examples.filter(col("label").isNotNull() & ~col("held_out")),
        FEATURES,
        max_user_weight,
    )
    scored = examples.withColumn("probability", model.probability())
    return scored.select(
        "order_id", "user_id", "avg_gap_so_far", "label", "held_out", "probability"
    )
