"""Toxicity severity scoring with cumulative-link ordinal regression (McCullagh, 1980).

A single weight vector scores each text, and ordered thresholds map the score to a grade:
P(grade > k) = sigmoid(score - threshold k). Features are words and word prefixes, which capture inflections of a stem.
Each feature value is the square root of its relative term frequency, so length alone does not raise a text's score.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, sqrt, xxhash64

from basketry.llm.frames import (
    Columns,
    map_batches,
    slice_batches,
    text_column,
    with_text_columns,
)
from basketry.llm.words import TokenizedTexts
from basketry.operators.skew import repartition_by_key
from basketry.sources.scratch import materialize

PREFIX_LENGTHS = (4, 5, 6, 7)

_MAX_ITERATIONS = 20_000
_TOLERANCE = 1e-4


@dataclass(frozen=True)
class SeverityModel:
    """A fitted model: ascending ``grades``, a threshold between adjacent grades, and a weight per hashed feature."""

    grades: np.ndarray
    thresholds: np.ndarray
    features: np.ndarray
    weights: np.ndarray


class _Sparse(NamedTuple):
    """A sparse document-feature matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray, n_rows: int) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], n_rows
        ).astype(float)

    def transposed(self) -> "_Sparse":
        return _Sparse(self.columns, self.rows, self.values)


def fit_severity_model(
    docs: DataFrame,
    labels: DataFrame,
    top_levels: int = 1,
    max_examples: int = 20_000,
    max_features: int = 2048,
    min_z_score: float = 5.0,
    penalty: float = 0.003,
) -> SeverityModel:
    """Fit a model on the documents that have an integer ``grade`` in ``labels``. The lowest grade means non-toxic.

    Labels are often binary, so ``top_levels`` splits the highest grade into that many equal-sized grades, based on each
    text's density of features associated with high grades.

    Training uses a hash-based sample of at most ``max_examples`` labels, deduplicated by text. The model keeps the
    ``max_features`` features whose presence is most strongly associated with the grade, requiring an absolute z-score
    of at least ``min_z_score``. ``max_examples`` and ``max_features`` bound the data collected to the driver. Rows with
    a null id, text or grade are dropped, and conflicting labels resolve to the highest grade. If there is only one
    grade, the model always predicts it; if there are none, it predicts 0.
    """
    examples = _sample_training_examples(docs, labels, max_examples)
    label_table = examples.select("example", "grade").toArrow().sort_by("example")
    example_ids = label_table["example"].to_numpy()
    grades = label_table["grade"].to_numpy()
    if len(np.unique(grades)) < 2:
        return SeverityModel(
            np.r_[grades, 0][:1], np.zeros(0), np.zeros(0, np.int64), np.zeros(0)
        )

    counts = map_batches(
        examples, _count_features, "feature long, n long, grade_sum long"
    )
    deviation = F.sum("grade_sum") - F.sum("n") * float(grades.mean())
    z_scores = counts.groupBy("feature").agg(
        (deviation / sqrt(F.sum("n") * float(grades.var()))).alias("trend")
    )
    abs_z = F.abs("trend")
    selected = (
        z_scores.filter(abs_z >= min_z_score)
        .orderBy(abs_z.desc(), "feature")
        .limit(max_features)
        .toArrow()
    )
    features = selected["feature"].to_numpy()

    schema = "example long, column int, value double"
    entries = map_batches(
        examples, partial(_iter_feature_entries, features=features), schema
    ).toArrow()
    row_ids, *rest = map(
        np.asarray,
        entries.sort_by([("example", "ascending"), ("column", "ascending")]).columns,
    )
    matrix = _Sparse(np.searchsorted(example_ids, row_ids), *rest)

    density = matrix.times(selected["trend"].to_numpy() > 0, len(grades))
    is_top_grade = grades == grades.max()
    bin_edges = np.quantile(
        density[is_top_grade], np.arange(1, top_levels) / top_levels
    )
    levels, ranks = np.unique(
        grades + is_top_grade * np.searchsorted(bin_edges, density), return_inverse=True
    )
    weights, thresholds = _fit_ordinal_regression(matrix, ranks, len(features), penalty)
    return SeverityModel(levels, thresholds, features, weights)


def predict_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Add ``severity`` (expected grade), ``grade`` (median grade) and ``p_toxic``, which is P(grade > lowest grade).

    Each row is scored independently on its full text, so ids and duplicates have no effect. Null or empty text is
    scored like any other text with no known features. A tie between two grades resolves to the lower one.
    """

    def predict(texts: pa.Array) -> Columns:
        scores = _build_feature_matrix(texts, model.features).times(
            model.weights, len(texts)
        )
        p_exceeds = _sigmoid(scores[:, None] - model.thresholds)
        expected_grade = model.grades[0] + p_exceeds @ np.diff(model.grades)
        return (
            expected_grade,
            model.grades[(p_exceeds > 0.5).sum(axis=1)],
            p_exceeds.max(axis=1, initial=0),
        )

    return with_text_columns(
        docs, predict, "severity double, grade long, p_toxic double"
    )


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return ``example, grade, text`` rows. Labels are sampled first and broadcast to avoid shuffling the corpus."""
    max_grades = (
        labels.groupBy("doc_id")
        .agg(F.max(col("grade").cast("long")).alias("grade"))
        .dropna()
    )
    matched_labels = max_grades.join(docs.select("doc_id"), "doc_id", "left_semi")
    sample = matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    texts = (
        docs.select("doc_id", text_column().alias("text"))
        .dropna()
        .join(broadcast(sample), "doc_id")
    )
    keyed = repartition_by_key(
        texts.withColumn("example", xxhash64("text")).drop("doc_id").distinct(),
        "example",
    )
    return materialize(
        keyed.groupBy("example").agg(
            F.max("grade").alias("grade"), F.min("text").alias("text")
        )
    )


def _extract_hashed_features(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and feature hash of every word and word prefix."""
    rows, features = [words.text_no], [words.hashes()]
    for length in PREFIX_LENGTHS:
        eligible_idx = np.flatnonzero(words.lengths >= length)
        rows.append(words.text_no[eligible_idx])
        features.append(words.hashes(length)[eligible_idx] + length)
    return np.concatenate(rows), np.concatenate(features).view(np.int64)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield, per batch, each feature's document frequency and the sum of those documents' grades."""
    for batch in slice_batches(batches):
        rows, features = _extract_hashed_features(TokenizedTexts(batch["text"]))
        vocabulary, columns = np.unique(features, return_inverse=True)
        rows, columns, _ = _build_count_matrix(rows, columns, len(vocabulary))
        yield vocabulary, np.bincount(columns), np.bincount(
            columns, batch["grade"].to_numpy()[rows]
        ).astype(np.int64)


def _iter_feature_entries(
    batches: Iterator[pa.RecordBatch], features: np.ndarray
) -> Iterator[Columns]:
    for batch in slice_batches(batches):
        matrix = _build_feature_matrix(batch["text"], features)
        yield batch["example"].take(matrix.rows), matrix.columns, matrix.values


def _build_feature_matrix(texts: pa.Array, vocabulary: np.ndarray) -> _Sparse:
    words = TokenizedTexts(texts)
    rows, features = _extract_hashed_features(words)
    columns = pc.index_in(features, pa.array(vocabulary)).fill_null(-1).to_numpy()
    rows, columns, counts = _build_count_matrix(
        rows[columns >= 0], columns[columns >= 0], len(vocabulary)
    )
    return _Sparse(rows, columns, np.sqrt(counts / words.counts[rows]))


def _build_count_matrix(rows: np.ndarray, columns: np.ndarray, width: int) -> _Sparse:
    flat_indices, counts = np.unique(rows * width + columns, return_counts=True)
    return _Sparse(*np.divmod(flat_indices, max(width, 1)), counts)


def _fit_ordinal_regression(
    matrix: _Sparse, ranks: np.ndarray, width: int, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by maximum likelihood, with an L2 term of ``penalty`` / 2 times their squared norm."""
    n_thresholds = ranks.max()
    matrix_t = matrix.transposed()

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:width]
        bounds = np.r_[-np.inf, params[width:], np.inf]
        if (np.diff(bounds) <= 0).any():
            return np.inf, params
        scores = matrix.times(weights, len(ranks))
        upper = bounds[ranks + 1] - scores
        lower = bounds[ranks] - scores
        # Avoid catastrophic cancellation: sigmoid(u) - sigmoid(l) = sigmoid(u) * sigmoid(-l) * (1 - exp(l - u)).
        gap = -np.expm1(lower - upper)
        loss = (np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(gap)).sum()
        grad_upper = -_sigmoid(-upper) - (1 - gap) / gap
        grad_lower = _sigmoid(lower) + (1 - gap) / gap
        grad_bounds = np.bincount(
            ranks + 1, grad_upper, n_thresholds + 2
        ) + np.bincount(ranks, grad_lower, n_thresholds + 2)
        gradient = np.r_[
            matrix_t.times(-grad_upper - grad_lower, width), grad_bounds[1:-1]
        ]
        return loss + penalty / 2 * params @ params, gradient + penalty * params

    cdf = np.cumsum(np.bincount(ranks))[:-1] / len(ranks)
    fitted_params = _minimise(
        loss_and_gradient, np.r_[np.zeros(width), np.log(cdf / (1 - cdf))]
    )
    return fitted_params[:width], fitted_params[width:]


def _minimise(
    loss_and_gradient: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
) -> np.ndarray:
    """Run gradient descent with Barzilai-Borwein step sizes and a nonmonotone line search.

    Each step is halved until its loss does not exceed the maximum of the last ten losses.
    """
    loss, gradient = loss_and_gradient(params)
    losses, step_size = [loss], 1.0
    for _ in range(_MAX_ITERATIONS):
        if np.abs(gradient).max() < _TOLERANCE:
            return params
        loss, next_gradient = loss_and_gradient(params - step_size * gradient)
        if loss > max(losses[-10:]):
            step_size /= 2
            continue
        step = -step_size * gradient
        grad_delta = next_gradient - gradient
        params = params + step
        gradient = next_gradient
        step_size = (step @ grad_delta) / (grad_delta @ grad_delta)
        losses.append(loss)
    raise ArithmeticError("the severity model did not converge; raise its penalty")


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
