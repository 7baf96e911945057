import json
import math
from collections import Counter
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from basketry.llm import encoding
from basketry.llm.queries import read_table, token_counts, get_tokenizer_path
from basketry.llm.token_counts import (
    compute_length_histogram,
    compute_length_quantiles,
    compute_truncation_totals,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

FRAGMENTS = [*" \n\t\r.,;:!?'\"-1aZéΣ漢😀\u00a0\u0085\u2003\u0301\x1c"]
FRAGMENTS += ["  ", "'s", "'LL", "word", " quartz", "<|endoftext|>"]


@cache
def both_ways(name: str) -> tuple[encoding.TokenEncoder, Tokenizer]:
    path = get_tokenizer_path(name)
    return encoding.TokenEncoder(
        Path(path).read_text(encoding="utf-8")
    ), Tokenizer.from_file(path)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    encoder, tokenizer = both_ways(name)
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [
        ids.tolist() for ids in encoder.encode(pa.array(texts, pa.string()))
    ] == expected


def test_encoding_is_correct_after_word_cache_eviction(monkeypatch, encode):
    monkeypatch.setattr(encoding, "_MAX_KNOWN_BYTES", 100)
    for text in (generate_text(seed, 300) for seed in range(5)):
        assert both_ways("word_bpe_49k.json")[0].encode(pa.array([text]))[
            0
        ].tolist() == encode(text)


def test_word_cache_memory_is_bounded_for_large_vocabulary(monkeypatch):
    encoder = encoding.TokenEncoder(
        Path(get_tokenizer_path()).read_text(encoding="utf-8")
    )
    monkeypatch.setattr(encoder, "_tokenize", lambda words: [bytes(400)] * len(words))
    baseline_bytes = pa.total_allocated_bytes()
    for batch in range(25):
        encoder.encode(pa.array([" ".join(f"w{batch}x{i}" for i in range(4000))]))
        assert pa.total_allocated_bytes() - baseline_bytes < 24 * 2**20


def test_rejects_tokenizer_that_crosses_word_boundaries():
    tokenizer_config = json.loads(
        Path(get_tokenizer_path()).read_text(encoding="utf-8")
    )
    tokenizer_config["pre_tokenizer"] = tokenizer_config["pre_tokenizer"][
        "pretokenizers"
    ][1]
    with pytest.raises(ValueError, match="independently"):
        encoding.TokenEncoder(json.dumps(tokenizer_config))


def test_histogram_statistics_match_brute_force(spark, encode, fragmented):
    texts = [
        *(generate_text(seed, 1 + seed**2) for seed in range(60)),
        generate_text(0, 60_000),
        *EDGE_CASE_TEXTS,
        *["tied"] * 28,
    ]
    lengths = sorted(len(encode(text)) for text in texts)
    docs_df = documents(spark, [(None, text, 1) for text in texts], "n_tokens int")
    histogram_df = compute_length_histogram(docs_df, get_tokenizer_path())

    rows = histogram_df.collect()
    assert {row.n_tokens: row.n_docs for row in rows} == Counter(lengths)
    for row in rows:
        longer_lengths = [length for length in lengths if length > row.n_tokens]
        assert (row.docs_longer, row.tokens_longer) == (
            len(longer_lengths),
            sum(longer_lengths),
        )
        assert (row.total_docs, row.total_tokens, row.next_length) == (
            100,
            sum(lengths),
            min(longer_lengths, default=None),
        )
        assert row.quantile == pytest.approx(1 - len(longer_lengths) / 100)
        assert row.truncated_tokens == sum(
            min(length, row.n_tokens) for length in lengths
        )

    percentiles = [0, 7, 50, 55, 99.5, 100]
    expected = {
        percentile / 100: lengths[max(math.ceil(percentile), 1) - 1]
        for percentile in percentiles
    }
    assert (
        dict(compute_length_quantiles(histogram_df, list(expected)).collect())
        == expected
    )

    limits = [0, 1, 100, 4096, lengths[-1], 10**7]
    retained_tokens = {
        limit: sum(min(length, limit) for length in lengths) for limit in limits
    }
    assert sorted(compute_truncation_totals(histogram_df, limits).collect()) == [
        (
            limit,
            sum(length > limit for length in lengths),
            retained_tokens[limit],
            sum(lengths) - retained_tokens[limit],
        )
        for limit in limits
    ]


def test_truncation_limit_below_min_length(spark):
    histogram_df = compute_length_histogram(
        documents(spark, [(1, "a b c"), (2, "a b c d e")]), get_tokenizer_path()
    )
    assert compute_truncation_totals(histogram_df, [2]).collect() == [(2, 2, 4, 4)]


def test_empty_table(spark):
    assert (
        compute_length_histogram(documents(spark, []), get_tokenizer_path()).collect()
        == []
    )


def test_query_counts_every_document(spark, sample_dir, encode):
    length_counts = Counter(
        len(encode(row.text))
        for row in read_table(spark, sample_dir, "documents").collect()
    )
    assert (
        dict(token_counts(spark, sample_dir).select("n_tokens", "n_docs").collect())
        == length_counts
    )
