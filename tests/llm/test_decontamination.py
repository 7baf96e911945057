import random
import re
from itertools import combinations

import numpy as np
import pytest

from basketry.llm import decontamination as module
from basketry.llm.decontamination import (
    MatchConfig,
    mark_contaminated,
    find_overlap_spans,
)
from basketry.llm.queries import decontamination, read_table
from basketry.llm.words import splitmix64
from basketry.session import create_local_df
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

ITEMS_SCHEMA = "item_id long, text string"


def find_words(text: str | None) -> list[re.Match]:
    return list(re.finditer(r"[^\W_]+", text or ""))


def brute_force_overlaps(docs: list[tuple], items: list[tuple]) -> list[tuple]:
    """Find overlap spans by comparing every document window with every benchmark item window."""
    item_windows = []
    for item_id, text in items:
        words = [word[0].lower() for word in find_words(text)]
        item_windows += [
            (item_id, words[start : start + 13])
            for start in range(max(len(words) - 12, len(words) >= 8))
        ]
    spans = []
    for doc_id, text in docs:
        matches = find_words(text)
        words = [word[0].lower() for word in matches]
        for i in range(len(words)):
            for item_id, item_window in item_windows:
                doc_window = words[i : i + len(item_window)]
                substitutions = sum(
                    a != b for a, b in zip(doc_window, item_window, strict=False)
                )
                if len(doc_window) == len(item_window) and substitutions <= (
                    2 if len(item_window) == 13 else 0
                ):
                    start, end, best_match = (
                        matches[i].start(),
                        matches[i + len(item_window) - 1].end(),
                        (substitutions, item_id),
                    )
                    if spans and spans[-1][0] == doc_id and start < spans[-1][2]:
                        _, start, prev_end, prev_best_match = spans.pop()
                        end, best_match = max(end, prev_end), min(
                            best_match, prev_best_match
                        )
                    spans.append((doc_id, start, end, best_match))
    return [
        (doc_id, start, end, item_id, substitutions)
        for doc_id, start, end, (substitutions, item_id) in spans
    ]


@pytest.mark.parametrize(
    "matching", [MatchConfig(), MatchConfig(16, 3), MatchConfig(8, 0)]
)
def test_at_least_one_seed_matches_after_allowed_substitutions(matching):
    word_hashes = splitmix64(np.arange(matching.window))
    for positions in combinations(range(matching.window), matching.substitutions):
        substituted = np.where(
            np.isin(np.arange(len(word_hashes)), positions),
            splitmix64(word_hashes),
            word_hashes,
        )
        assert (
            np.array(matching.seeds(word_hashes, len(word_hashes)))
            == matching.seeds(substituted, len(word_hashes))
        ).any()


@pytest.mark.parametrize("filter_bits", [module.MAX_FILTER_BITS, 64])
def test_spans_match_brute_force_even_with_saturated_filter(
    spark, fragmented, monkeypatch, filter_bits
):
    monkeypatch.setattr(module, "MAX_FILTER_BITS", filter_bits)
    rng = random.Random(0)
    items = [
        (item_id, generate_text(f"item {size}", size, "bb"))
        for item_id, size in enumerate([7, 8, 12, 13, 20, 40, 40])
    ]

    def make_noisy_quote(text: str, noise: float) -> str:
        return ",\n ".join(
            "other" if rng.random() < noise else word.title() for word in text.split()
        )

    quotes = [
        make_noisy_quote(text, noise)
        for _, text in items
        for noise in (0, 0.1, 0.2, 0.3)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *quotes,
        *(
            f"😀 {generate_text(quote, 9)} {quote} {generate_text(0, 20)} {quote}"
            for quote in quotes
        ),
    ]
    docs, items = list(enumerate(texts)), [*items, (8, None), (9, "")]
    spans_df = find_overlap_spans(
        documents(spark, docs), create_local_df(spark, items, ITEMS_SCHEMA)
    ).drop("text_hash")
    expected = brute_force_overlaps(docs, items)
    assert sorted(spans_df.collect()) == expected and {
        span[-1] for span in expected
    } == {0, 1, 2}


def test_windows_do_not_cross_document_boundaries(spark):
    words = generate_text("item", 14).split()
    docs = documents(
        spark, [(1, " ".join(words[:7])), (2, " ".join(words[7:]))], partitions=1
    )
    assert (
        find_overlap_spans(
            docs, create_local_df(spark, [(1, " ".join(words))], ITEMS_SCHEMA)
        ).collect()
        == []
    )


def test_handles_long_texts_duplicate_rows_null_ids_and_conflicting_columns(spark):
    item = generate_text("item", 15, "cc")
    rows = [
        (1, item),
        (1, item),
        (1, "clean"),
        (None, item),
        (None, None),
        (2, f"{generate_text(0, 200_000)} {item}"),
    ]
    docs = documents(
        spark, [(*row, "x", "y") for row in rows], "overlaps string, words string"
    )
    marked_rows = mark_contaminated(
        docs, create_local_df(spark, [(None, item)], ITEMS_SCHEMA)
    ).collect()
    assert len(marked_rows) == len(rows)
    for row in marked_rows:
        assert row.contaminated == (item in (row.text or "")) and row.words == "y"
        assert [row.text[span.start : span.end] for span in row.overlaps] == [
            item
        ] * row.contaminated


def test_windows_of_duplicate_rows_are_deduplicated_before_merging(spark, monkeypatch):
    item = generate_text("item", 15)
    monkeypatch.setattr(module, "_merge_windows", lambda windows: windows)
    windows_df = find_overlap_spans(
        documents(spark, [(1, item)] * 500),
        create_local_df(spark, [(1, item)], ITEMS_SCHEMA),
    )
    assert windows_df.count() == 15 - MatchConfig().window + 1


def test_query_does_not_shuffle_text_column(spark, fragmented, sample_dir, capsys):
    decontamination(spark, sample_dir).explain("formatted")
    shuffle_inputs = re.findall(
        r"\(\d+\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert shuffle_inputs and not any("text#" in columns for columns in shuffle_inputs)


def test_empty_tables(spark):
    rows = [(1, generate_text(0, 20))]
    assert (
        mark_contaminated(
            documents(spark, []), create_local_df(spark, rows, ITEMS_SCHEMA)
        ).collect()
        == []
    )
    assert (
        not mark_contaminated(
            documents(spark, rows), create_local_df(spark, [], ITEMS_SCHEMA)
        )
        .first()
        .contaminated
    )


def test_query_flags_documents_that_quote_benchmark_items(spark, larger_sample_dir):
    def read_normalized_texts(table: str) -> dict[int, str]:
        rows = read_table(spark, larger_sample_dir, table).collect()
        return {
            row[0]: " ".join(word[0].lower() for word in find_words(row.text))
            for row in rows
        }

    items = [text.split() for text in read_normalized_texts("benchmark").values()]
    windows = [
        " ".join(words[start : start + 13])
        for words in items
        for start in range(len(words) - 12)
    ]
    expected_ids = {
        doc_id
        for doc_id, text in read_normalized_texts("documents").items()
        if any(window in text for window in windows)
    }
    assert (
        expected_ids
        and {
            row.doc_id
            for row in decontamination(spark, larger_sample_dir).collect()
            if row[1]
        }
        == expected_ids
    )
