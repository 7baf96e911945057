import pytest

import corpus_pipeline
from basketry.llm.queries import DOCUMENT_LIMITS
from basketry.session import create_local_df
from tests.comparison import assert_same_rows
from tests.llm.corpus import documents, generate_text
from tests.llm.test_packing import assert_valid_packing

METADATA_SCHEMA = "lang string, source string, n_chars long"
CONFLICTING_COLUMNS_SCHEMA = (
    "score string, keep string, row string, fingerprint string, n_passages string"
)
FOOTER = generate_text("footer", 15)
ITEM = generate_text("item", 20)


def row(doc_id: int | None, text: str | None, lang: str | None = "aa") -> tuple:
    return doc_id, text, lang, None, None if text is None else len(text)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    create_local_df(spark, [(1, ITEM)], "item_id long, text string").write.parquet(
        str(path / "benchmark.parquet")
    )
    return str(path)


def test_run_applies_every_stage(spark, folder, encode):
    clean_texts = {doc_id: generate_text(doc_id, 400) for doc_id in range(8)}
    rows = [
        *(row(doc_id, f"{text}\n{FOOTER}") for doc_id, text in clean_texts.items()),
        row(10, "1 2 3"),
        row(11, generate_text(11, 100, "cc"), None),
        row(14, generate_text(14, 100, "bb"), None),
        row(12, clean_texts[0].upper()),
        row(13, f"{generate_text(13, 50)} {ITEM}"),
    ]
    documents(spark, rows, METADATA_SCHEMA).write.parquet(f"{folder}/documents.parquet")
    expected_texts = clean_texts | {7: f"{clean_texts[7]}\n{FOOTER}"}
    ids_by_doc = {doc_id: [*encode(text), 1] for doc_id, text in expected_texts.items()}
    assert_valid_packing(
        corpus_pipeline.run(spark, folder).collect(), ids_by_doc, DOCUMENT_LIMITS
    )


LONG_ROW = row(1, generate_text(1, 100_000))
REPEATED = row(2, generate_text(2, 30))
NO_ID = row(None, generate_text(3, 30))
NO_LABEL = row(4, generate_text(4, 30), None)
NULL, EMPTY = row(5, None), row(6, "")
EDGE_CASE_ROWS = [LONG_ROW, REPEATED, REPEATED, NO_ID, NO_LABEL, NULL, EMPTY]


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("language_id", [LONG_ROW, REPEATED, REPEATED, NO_ID, NO_LABEL]),
        ("line_dedup", EDGE_CASE_ROWS),
        ("simhash_dedup", [LONG_ROW, REPEATED, NO_ID, NO_LABEL, NULL]),
        ("decontamination", EDGE_CASE_ROWS),
    ],
)
def test_filter_stages_handle_edge_case_rows_and_conflicting_columns(
    spark, folder, name, expected
):
    docs = documents(
        spark,
        [(*record, *"vwxyz") for record in EDGE_CASE_ROWS],
        f"{METADATA_SCHEMA}, {CONFLICTING_COLUMNS_SCHEMA}",
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, folder)
    assert result_df.dtypes == docs.dtypes
    assert_same_rows(result_df.collect(), [(*record, *"vwxyz") for record in expected])


def test_packing_handles_edge_case_rows_and_conflicting_columns(spark, folder, encode):
    docs = documents(
        spark,
        [(*record, *"vwxyz") for record in EDGE_CASE_ROWS],
        f"{METADATA_SCHEMA}, {CONFLICTING_COLUMNS_SCHEMA}",
    )
    pieces = corpus_pipeline.pack_sequences(spark, docs, folder).collect()
    assert sum(piece.length for piece in pieces) == sum(
        len(encode(record[1])) + 1 for record in EDGE_CASE_ROWS
    )


def test_drop_shared_lines_updates_n_chars(spark, folder):
    docs = documents(
        spark,
        [row(doc_id, f"é{doc_id}\n{FOOTER}") for doc_id in range(5)],
        METADATA_SCHEMA,
    )
    expected = [
        *(row(doc_id, f"é{doc_id}") for doc_id in range(4)),
        row(4, f"é4\n{FOOTER}"),
    ]
    assert_same_rows(
        corpus_pipeline.drop_shared_lines(spark, docs, folder).collect(), expected
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_empty_table(spark, folder, name):
    assert (
        dict(corpus_pipeline.STAGES)[name](
            spark, documents(spark, [], METADATA_SCHEMA), folder
        ).collect()
        == []
    )
