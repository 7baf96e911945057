import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from basketry.llm.packing import (
    SequenceLimits,
    Piece,
    pack_pieces,
    pack_examples,
    explode_segments,
)
from basketry.llm.queries import (
    DOCUMENT_LIMITS,
    pack_document_pieces,
    read_table,
    sequence_packing,
    get_tokenizer_path,
)
from tests.comparison import get_physical_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text


def assert_valid_packing(
    pieces: list, ids_by_doc: dict[int, list[int]], limits: SequenceLimits
) -> float:
    """Assert that each token is packed once and sequences are contiguous and within limits. Return the padding ratio."""
    packed_tokens = Counter()
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        ids = ids_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            packed_tokens[piece.doc_id],
            len(ids),
        ) and piece.length > 0
        assert piece.ids_crc32 == zlib.crc32(
            np.array(ids[piece.start : piece.start + piece.length], "<u4")
        )
        packed_tokens[piece.doc_id] += piece.length
    assert packed_tokens == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        sequence = sequences[piece.sequence_id]
        assert (
            piece.offset
            == sum(segment.length for segment in sequence)
            <= limits.tokens - piece.length
        )
        sequence.append(piece)
        assert (
            len(sequence) <= limits.segments
            and sum(segment.loss_tokens for segment in sequence) <= limits.loss_tokens
        )
    return 1 - packed_tokens.total() / (len(sequences) * limits.tokens)


def example(tokens: int, loss_tokens: int) -> Piece:
    return Piece(None, 0, tokens, tokens - loss_tokens, np.zeros(tokens))


def test_query_packs_all_documents_with_little_padding(spark, sample_dir, encode):
    ids_by_doc = {
        row.doc_id: [*encode(row.text), 1]
        for row in read_table(spark, sample_dir, "documents").collect()
    }
    result_df = sequence_packing(spark, sample_dir)
    assert assert_valid_packing(result_df.collect(), ids_by_doc, DOCUMENT_LIMITS) < 0.02
    assert "Exchange" not in get_physical_plan(result_df)


def test_packs_edge_case_and_very_long_texts(spark, encode, fragmented):
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 50_000), "a " * 2047, "a " * 2048]
    docs = documents(
        spark,
        [(*row, "x", "y") for row in enumerate(texts)],
        "ids string, prompt string",
    )
    ids_by_doc = {doc_id: [*encode(text), 1] for doc_id, text in enumerate(texts)}
    assert_valid_packing(
        pack_document_pieces(docs).collect(), ids_by_doc, DOCUMENT_LIMITS
    )


def test_splits_documents_just_over_half_the_limit_to_reduce_padding(spark, encode):
    text = "a " * 1100
    pieces = pack_document_pieces(
        documents(spark, enumerate([text] * 200), partitions=1)
    ).collect()
    assert (
        assert_valid_packing(
            pieces, dict.fromkeys(range(200), [*encode(text), 1]), DOCUMENT_LIMITS
        )
        < 0.02
    )


def test_packs_instruction_examples_unsplit_within_all_limits(spark, encode):
    # Synthetic prompts and responses.
    rows = [
        (doc_id, generate_text(doc_id, doc_id % 9), generate_text(-doc_id, doc_id % 17))
        for doc_id in range(300)
    ]
    limits = SequenceLimits(tokens=128, segments=5, loss_tokens=48)
    examples_df = documents(spark, rows, "question string")
    sequences_df = pack_examples(
        examples_df, get_tokenizer_path(), 7, limits, prompt="question", pool_size=40
    )
    pieces = explode_segments(sequences_df).collect()
    assert_valid_packing(
        pieces,
        {
            doc_id: [*encode(question), *encode(text), 7]
            for doc_id, text, question in rows
        },
        limits,
    )
    assert sorted((piece.doc_id, piece.loss_tokens) for piece in pieces) == [
        (doc_id, len(encode(text)) + 1) for doc_id, text, _ in rows
    ]


def test_splits_example_exceeding_loss_token_limit(spark):
    examples_df = documents(spark, [(1, "b " * 9, "a " * 12)], "question string")
    pieces_df = explode_segments(
        pack_examples(
            examples_df,
            get_tokenizer_path(),
            7,
            SequenceLimits(10, 3, 4),
            prompt="question",
        )
    )
    assert sorted(pieces_df.select("start", "length", "loss_tokens").collect()) == [
        (0, 10, 0),
        (10, 6, 4),
        (16, 4, 4),
        (20, 2, 2),
    ]


def test_dot_product_heuristic_pairs_examples_with_complementary_demands():
    sequences = list(
        pack_pieces(
            [example(50, 10)] * 4 + [example(50, 40)] * 4, SequenceLimits(100, 4, 50)
        )
    )
    assert [
        sorted(piece.demand.loss_tokens for piece in sequence) for sequence in sequences
    ] == [[10, 40]] * 4


def test_packs_duplicate_rows_and_null_ids_in_input_order(spark):
    docs = documents(spark, [(2, "a"), (None, "a"), (2, "a"), (1, "a")], partitions=1)
    assert pack_document_pieces(docs).select("doc_id", "offset").collect() == [
        (2, 0),
        (None, 2),
        (2, 4),
        (1, 6),
    ]


def test_empty_table_and_invalid_limits(spark):
    assert pack_document_pieces(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="positive"):
        pack_examples(
            documents(spark, []), get_tokenizer_path(), 1, SequenceLimits(loss_tokens=0)
        )
