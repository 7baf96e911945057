"""Training and evaluation of logistic regression models on a ``label`` column."""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    exp,
    floor,
    least,
    lit,
    pmod,
    try_divide,
    xxhash64,
)

from basketry.session import create_local_df
from basketry.sources.store import Store

HOLDOUT_FOLDS = 5
SCORE_BINS = 10_000

# Features compress well on disk, but each training task scans its examples uncompressed in every iteration.
EXAMPLES_PER_TASK = 2**19


@dataclass(frozen=True)
class Classifier:
    """A fitted model. It holds only coefficients, so it can be stored as a table and score rows without a UDF."""

    intercept: float
    weights: dict[str, float]

    def probability(self) -> Column:
        """Return the probability that the label is 1, as an expression over the feature columns."""
        terms = (
            col(feature) * weight for feature, weight in sorted(self.weights.items())
        )
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))

    def save(self, store: Store, table: str) -> None:
        schema = "intercept double, weights map<string, double>"
        with store.batch() as batch:
            batch.replace(
                table,
                create_local_df(store.spark, [(self.intercept, self.weights)], schema),
            )

    @classmethod
    def load(cls, store: Store, table: str) -> "Classifier":
        return cls(*store.read(table).first())


def is_holdout_user(user_id: Column) -> Column:
    """Return whether a customer is in the 20% holdout set. The split depends only on the user id."""
    return pmod(xxhash64(lit("holdout"), user_id), lit(HOLDOUT_FOLDS)) == 0


def fit_classifier(
    examples: DataFrame, features: Sequence[str], max_user_weight: int | None = None
) -> Classifier:
    """Fit on all examples. Each row needs the label, the features and ``user_examples``, its customer's example count.

    Examples are weighted equally by default. ``max_user_weight`` caps each customer's total weight, so that a shared
    guest account cannot dominate the model. One all-zero example per label is added, so that the model can be fitted on
    any input.
    """
    num_partitions = ceil(examples.count() / EXAMPLES_PER_TASK)
    if num_partitions <= examples.rdd.getNumPartitions():
        return _fit_logistic_regression(examples, features, max_user_weight)
    # Persist because training evaluates its input several times and would repeat the shuffle each time.
    repartitioned = examples.repartition(num_partitions, *examples.columns).persist()
    try:
        return _fit_logistic_regression(repartitioned, features, max_user_weight)
    finally:
        repartitioned.unpersist()


def _fit_logistic_regression(
    examples: DataFrame, features: Sequence[str], max_user_weight: int | None
) -> Classifier:
    weight = least(lit(1.0), lit(max_user_weight) / col("user_examples"))
    weighted = examples.select(
        "label", weight.alias("weight"), array(*features).alias("features")
    )
    dummy_rows = create_local_df(
        examples.sparkSession,
        [(label, 1.0, [0.0] * len(features)) for label in (0, 1)],
        weighted.schema,
    )
    training = weighted.union(dummy_rows).withColumn(
        "features", array_to_vector("features")
    )
    model = LogisticRegression(
        family="binomial", weightCol="weight", regParam=1e-3, tol=1e-5
    ).fit(training)
    return Classifier(
        model.intercept,
        dict(zip(features, model.coefficients.toArray().tolist(), strict=True)),
    )


def evaluate_scores(scored: DataFrame, score_columns: Sequence[str]) -> DataFrame:
    """Return the row count, mean score, mean label and ROC AUC for each score column. Scores must be in [0, 1].

    The AUC is approximated from a histogram of the scores, so only the bins need to be sorted.
    """
    bins = (
        scored.unpivot("label", list(score_columns), "score_name", "score")
        .groupBy("score_name", floor(col("score") * SCORE_BINS).alias("bin"))
        .agg(
            count("*").alias("rows"),
            F.sum("label").cast("double").alias("hits"),
            F.sum("score").alias("scores"),
        )
        .withColumn("misses", col("rows") - col("hits"))
    )
    negatives_below = (
        F.sum("misses").over(Window.partitionBy("score_name").orderBy("bin"))
        - col("misses") / 2
    )
    return (
        bins.withColumn("right_pairs", col("hits") * negatives_below)
        .groupBy("score_name")
        .agg(
            F.sum("rows").alias("row_count"),
            (F.sum("scores") / F.sum("rows")).alias("mean_score"),
            (F.sum("hits") / F.sum("rows")).alias("mean_label"),
            try_divide(F.sum("right_pairs"), F.sum("hits") * F.sum("misses")).alias(
                "area_under_roc"
            ),
        )
    )
