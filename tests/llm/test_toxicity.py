import random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from basketry.llm.queries import read_table, toxicity
from basketry.llm.toxicity import (
    _fit_ordinal_regression,
    _Sparse,
    fit_severity_model,
    predict_severity,
)
from basketry.session import create_local_df
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

LABELS_SCHEMA = "doc_id long, grade int"

# Synthetic insults for severity grades 1, 2 and 5.
INSULTS = {0: "", 1: "grumb", 2: "snarf", 5: "vilek"}


def generate_graded_text(seed: int, grade: int) -> str:
    rng = random.Random(seed)
    insults = (
        [INSULTS[grade] + rng.choice("aiou") for _ in range(rng.randint(2, 4))]
        if grade
        else []
    )
    return " ".join([generate_text(seed, rng.randint(30, 60)), *insults])


def make_labelled_docs(spark, doc_ids: range) -> tuple:
    labels = [(doc_id, [0, 0, 0, 1, 2, 5][doc_id % 6]) for doc_id in doc_ids]
    return documents(
        spark,
        [(doc_id, generate_graded_text(doc_id, grade)) for doc_id, grade in labels],
    ), create_local_df(spark, labels, LABELS_SCHEMA)


@pytest.fixture(scope="module")
def model(spark):
    return fit_severity_model(*make_labelled_docs(spark, range(6000)))


def test_classifies_unseen_texts_into_four_grades(spark, model):
    assert (
        model.grades.tolist() == [0, 1, 2, 5] and (np.diff(model.thresholds) > 0).all()
    )
    docs_df, labels_df = make_labelled_docs(spark, range(-300, 0))
    true_grades = dict(labels_df.collect())
    rows = predict_severity(docs_df, model).collect()
    assert np.mean([row.grade == true_grades[row.doc_id] for row in rows]) >= 0.95
    assert np.mean([abs(row.severity - true_grades[row.doc_id]) for row in rows]) < 0.1


def test_ordinal_regression_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 3))
    weights = [1.0, -2.0, 0.0]
    thresholds = [-1.0, 0.5, 2.0]
    ranks = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    fitted_params = _fit_ordinal_regression(
        _Sparse(*features.nonzero(), features.ravel()), ranks, 3, penalty=0.003
    )
    assert np.concatenate(fitted_params) == pytest.approx(
        weights + thresholds, abs=0.08
    )


def test_predicts_held_out_labels(spark, largest_sample_dir):
    docs_df = read_table(spark, largest_sample_dir, "documents")
    labels_df = read_table(spark, largest_sample_dir, "labels")
    model = fit_severity_model(
        docs_df,
        labels_df.filter("doc_id % 4 > 0").withColumn("grade", col("toxic")),
        top_levels=2,
    )
    predictions_df = predict_severity(
        docs_df.join(labels_df.filter("doc_id % 4 = 0"), "doc_id"), model
    )
    flag_rates = dict(
        predictions_df.groupBy("toxic")
        .agg(avg((col("grade") > 0).cast("int")))
        .collect()
    )
    assert (
        model.grades.tolist() == [0, 1, 2]
        and flag_rates[1] >= 0.9
        and flag_rates[0] <= 0.005
    )


def test_edge_cases_long_texts_and_column_name_collisions(spark, model, fragmented):
    long_texts = [
        generate_text(0, 200_000),
        generate_text(0, 100_000) + " vileka" * 8000,
    ]
    docs_df = documents(
        spark,
        [(None, text, "x") for text in EDGE_CASE_TEXTS * 2 + long_texts],
        "severity string",
    )
    rows = predict_severity(docs_df, model).collect()
    assert [row.grade for row in rows] == [0] * (len(rows) - 1) + [5]
    assert all(0 <= row.p_toxic <= 1 and 0 <= row.severity <= 5 for row in rows)


def test_duplicates_nulls_and_conflicting_labels_do_not_change_weights(spark):
    docs_df, labels_df = make_labelled_docs(spark, range(300))
    dirty_labels_df = create_local_df(
        spark, [(None, 5), (3, None), (5, 0), (900, 5), (901, 5)], LABELS_SCHEMA
    )
    dirty_docs_df = documents(spark, [(None, "vileka"), (900, None)])
    clean_model = fit_severity_model(docs_df, labels_df)
    dirty_model = fit_severity_model(
        docs_df.union(docs_df).union(dirty_docs_df), labels_df.union(dirty_labels_df)
    )
    assert clean_model.weights.tolist() == dirty_model.weights.tolist()


def test_fit_respects_max_features_and_max_examples(spark):
    assert (
        len(
            fit_severity_model(
                *make_labelled_docs(spark, range(300)), max_features=2
            ).weights
        )
        == 2
    )
    assert (
        len(
            fit_severity_model(
                *make_labelled_docs(spark, range(300)), max_examples=1
            ).grades
        )
        == 1
    )


@pytest.mark.parametrize(
    ("labels", "expected"), [([], 0), ([(1, 3)], 3), ([(1, 1), (2, 2)], 1.5)]
)
def test_predicts_constant_with_too_few_labels(spark, labels, expected):
    docs_df = documents(spark, [(1, "one"), (2, "two")])
    predictions_df = predict_severity(
        docs_df,
        fit_severity_model(docs_df, create_local_df(spark, labels, LABELS_SCHEMA)),
    )
    assert (
        predictions_df.select("severity", "grade").collect()
        == [(expected, int(expected))] * 2
    )


def test_empty_table(spark, model):
    assert predict_severity(documents(spark, []), model).collect() == []


def test_query_scores_every_document(spark, larger_sample_dir):
    rows = toxicity(spark, larger_sample_dir).collect()
    assert len(rows) == read_table(spark, larger_sample_dir, "documents").count()
    assert all(row.toxic == (row.p_toxic > 0.5) for row in rows) and {
        row.grade for row in rows
    } == {0, 1, 2}
