import zlib

import pytest

from basketry.llm.language import identify_language, fit_prototypes
from basketry.llm.queries import language_id, read_table
from tests.comparison import get_physical_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, SYLLABLES, documents, generate_text

LABELLED_DOCS = [
    (doc_id, generate_text(doc_id, 80, language), language)
    for doc_id, language in enumerate([*SYLLABLES] * 10)
]


@pytest.fixture(scope="module")
def prototypes(spark):
    invalid_rows = [
        (90, None, "aa"),
        (91, "123", "digits"),
        (None, generate_text(0, 9), None),
    ]
    return fit_prototypes(documents(spark, LABELLED_DOCS + invalid_rows, "lang string"))


def test_accuracy_on_held_out_documents(spark, larger_sample_dir):
    labels = dict(
        read_table(spark, larger_sample_dir, "documents")
        .select("doc_id", "lang")
        .collect()
    )
    rows = language_id(spark, larger_sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert sum(is_correct) / len(is_correct) >= 0.98


def test_fit_ignores_null_labels_and_texts_without_letters(prototypes):
    assert prototypes.languages == ("aa", "bb", "cc")


def test_edge_case_texts_are_undetermined_iff_they_have_no_letters(spark, prototypes):
    for row in identify_language(
        documents(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2]), prototypes
    ).collect():
        assert (row.lang_pred == "und") == (not any(map(str.isalpha, row.text or "")))
        assert 0 <= row.score <= (0 if row.lang_pred == "und" else 1)


def test_very_long_text_is_not_truncated(spark, prototypes):
    text = generate_text(1, 20_000, "aa") + " " + generate_text(2, 200_000, "cc")
    assert (
        identify_language(documents(spark, [(1, text)]), prototypes).first().lang_pred
        == "cc"
    )


def test_score_is_order_sensitive_and_case_insensitive(spark, prototypes):
    text = generate_text("new", 60, "bb")
    rows = identify_language(
        documents(spark, enumerate([text, text.upper(), text[::-1]])), prototypes
    ).collect()
    assert rows[0].score == rows[1].score > 0.7 > 0.3 > rows[2].score


def test_results_do_not_depend_on_partitioning(spark, prototypes, fragmented):
    refitted = fit_prototypes(
        documents(spark, LABELLED_DOCS[::-1], "lang string", partitions=1)
    )
    assert (refitted.vectors == prototypes.vectors).all()


def test_breaks_ties_alphabetically_and_replaces_conflicting_columns(spark):
    rows = [(1, "same", "yy", "x", 7), (2, "same", "xx", "x", 7)]
    docs = documents(spark, rows, "lang string, Score string, `a.b` int")
    result_df = identify_language(docs, fit_prototypes(docs))
    assert result_df.columns == ["doc_id", "text", "lang", "a.b", "lang_pred", "score"]
    assert [(row.lang_pred, row.score) for row in result_df.collect()] == [
        ("xx", 1.0)
    ] * 2


def test_empty_tables(spark, prototypes):
    empty_df = documents(spark, [], "lang string")
    assert identify_language(empty_df, prototypes).collect() == []
    assert identify_language(
        documents(spark, [(1, "word")]), fit_prototypes(empty_df)
    ).first()[2:] == ("und", 0)


def test_fit_raises_when_max_languages_is_exceeded(spark):
    with pytest.raises(ValueError, match="more than 2"):
        fit_prototypes(documents(spark, LABELLED_DOCS, "lang string"), max_languages=2)


def test_filter_does_not_reevaluate_prediction_udf(spark, sample_dir, prototypes):
    plan = get_physical_plan(
        identify_language(
            read_table(spark, sample_dir, "documents"), prototypes
        ).filter("score > 0.5")
    )
    assert plan.count(") ArrowEvalPython") == 1 and "Exchange" not in plan
