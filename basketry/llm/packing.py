"""Pack examples into training sequences subject to three limits: tokens, segments and loss tokens.

This is vector bin packing with the dot-product heuristic (Panigrahy, Talwar, Uyeda and Wieder, 2011). Each step adds
the example whose demand vector has the largest dot product with the remaining capacity, so a sequence that has used
most of its loss budget favors examples that are mostly prompt.

Each task tokenizes its own partition and packs from a bounded pool, so neither text nor token ids are shuffled.
"""

from collections.abc import Iterable, Iterator
from itertools import accumulate, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, crc32, inline, lit, monotonically_increasing_id

from basketry.llm.encoding import (
    ENCODING_SLICE_BYTES,
    TOKEN_ID_DTYPE,
    broadcast_encoder,
)
from basketry.llm.frames import Columns, map_batches, slice_batches, text_column

_SEGMENT_SCHEMA = "struct<doc_id: long, start: long, length: long, loss_tokens: long, doc_tokens: long, offset: long>"
_SEQUENCES_PER_BATCH = 256


class SequenceLimits(NamedTuple):
    """Maximum number of tokens, segments and loss tokens per sequence."""

    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048


class Piece(NamedTuple):
    """A slice of one example's token ids, from ``start``. The first ``prompt_tokens`` are masked from the loss."""

    doc_id: int | None
    start: int
    doc_tokens: int
    prompt_tokens: int
    ids: np.ndarray

    @property
    def demand(self) -> SequenceLimits:
        return SequenceLimits(len(self.ids), 1, len(self.ids) - self.prompt_tokens)

    def fitting(self, capacity: SequenceLimits) -> int:
        """Return the number of leading tokens that fit within ``capacity``."""
        return min(
            len(self.ids), capacity.tokens, self.prompt_tokens + capacity.loss_tokens
        )

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        head_prompt_tokens = min(self.prompt_tokens, length)
        head = self._replace(prompt_tokens=head_prompt_tokens, ids=self.ids[:length])
        tail = self._replace(
            start=self.start + length,
            prompt_tokens=self.prompt_tokens - head_prompt_tokens,
        )
        return head, tail._replace(ids=self.ids[length:])


def pack_examples(
    examples: DataFrame,
    tokenizer_path: str,
    eos_token_id: int,
    limits: SequenceLimits = SequenceLimits(),
    prompt: str | None = None,
    max_gap: int | None = None,
    pool_size: int = 2048,
) -> DataFrame:
    """Tokenize and pack examples, returning one row per sequence with ``sequence_id``, ``ids`` and ``segments``.

    Each example consists of the tokens of the optional ``prompt`` column (masked from the loss), the tokens of
    ``text``, and ``eos_token_id``. ``ids`` holds the unpadded token ids as little-endian 32-bit integers. Each entry of
    ``segments`` holds ``doc_id, start, length, loss_tokens, doc_tokens, offset``; the last ``loss_tokens`` tokens of a
    segment count toward the loss. An example is split only if it exceeds a limit on its own or, when ``max_gap`` is
    set, to fill a sequence that would otherwise have more than ``max_gap`` unused tokens.

    Every token is packed exactly once. Null or empty text encodes to just ``eos_token_id``. Every row is treated as an
    example regardless of its id, including duplicates. Ties are broken by row order, so task retries on a stored table
    are deterministic; materialize or sort shuffled input first. Sequence ids are unique but not consecutive. Empty
    input returns no rows.
    """
    if min(limits) < 1:
        raise ValueError(f"limits must be positive: {limits}")
    get_encoder = broadcast_encoder(examples.sparkSession, tokenizer_path)
    eos_ids = np.array([eos_token_id], TOKEN_ID_DTYPE)

    def iter_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        for batch in slice_batches(batches, ENCODING_SLICE_BYTES):
            prompts = get_encoder().encode(batch["prompt"])
            texts = get_encoder().encode(batch["text"])
            for doc_id, prompt_ids, text_ids in zip(
                batch["doc_id"].to_pylist(), prompts, texts, strict=True
            ):
                ids = np.concatenate([prompt_ids, text_ids, eos_ids])
                remainder = Piece(doc_id, 0, len(ids), len(prompt_ids), ids)
                while (length := remainder.fitting(limits)) < len(remainder.ids):
                    head, remainder = remainder.cut(length)
                    yield head
                yield remainder

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        sequences = _pack_in_pools(iter_pieces(batches), limits, max_gap, pool_size)
        while chunk := list(islice(sequences, _SEQUENCES_PER_BATCH)):
            yield [
                b"".join(piece.ids for piece in sequence) for sequence in chunk
            ], list(map(_build_segments, chunk))

    prompt_text = col(prompt) if prompt else lit(None)
    inputs = examples.select(
        col("doc_id").cast("long"), prompt_text.cast("string"), text_column()
    )
    packed = map_batches(
        inputs.toDF("doc_id", "prompt", "text"),
        pack_partition,
        f"ids binary, segments array<{_SEGMENT_SCHEMA}>",
    )
    return packed.select(
        monotonically_increasing_id().alias("sequence_id"), "ids", "segments"
    )


def explode_segments(sequences: DataFrame) -> DataFrame:
    """Explode :func:`pack_examples` output to one row per segment, with its ``ids`` and checksum ``ids_crc32``."""
    id_bytes = TOKEN_ID_DTYPE.itemsize
    ids = col("ids").substr(
        (col("offset") * id_bytes + 1).cast("int"),
        (col("length") * id_bytes).cast("int"),
    )
    segments = sequences.select("sequence_id", "ids", inline("segments")).withColumn(
        "ids", ids
    )
    position_cols = ["doc_tokens", "sequence_id", "offset"]
    return segments.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        *position_cols,
        "loss_tokens",
        "ids",
    )


def pack_pieces(
    pieces: Iterable[Piece], limits: SequenceLimits, max_gap: int | None = None
) -> Iterator[list[Piece]]:
    """Greedily pack pieces, filling one sequence at a time. Each piece must already fit within ``limits``."""
    pieces = list(pieces)
    demands = np.array([piece.demand for piece in pieces], float).T.copy()
    # Normalize demand and capacity by their limits, and weight each resource by its mean demand across the pool.
    weights = demands.mean(axis=1) / np.array(limits, float) ** 3
    n_pending = len(pieces)
    while n_pending:
        capacity, placed = limits, []
        while n_pending and capacity.tokens and capacity.segments:
            scores = (weights * capacity) @ demands
            feasible_scores = scores * (
                (demands[0] <= capacity.tokens) & (demands[2] <= capacity.loss_tokens)
            )
            if feasible_scores[best_idx := feasible_scores.argmax()]:
                placed.append(pieces[best_idx])
                n_pending -= 1
            else:
                best_idx = scores.argmax()
                length = pieces[best_idx].fitting(capacity)
                if max_gap is None or length <= max_gap:
                    break
                head, pieces[best_idx] = pieces[best_idx].cut(length)
                placed.append(head)
            usage = placed[-1].demand
            demands[:, best_idx] = (
                pieces[best_idx].demand if placed[-1] is not pieces[best_idx] else 0
            )
            capacity = SequenceLimits(
                *(
                    available - used
                    for available, used in zip(capacity, usage, strict=True)
                )
            )
        yield placed


def _pack_in_pools(
    pieces: Iterator[Piece], limits: SequenceLimits, max_gap: int | None, pool_size: int
) -> Iterator[list[Piece]]:
    """Pack one pool at a time. A pool's last sequence is rarely full, so its pieces carry over to the next pool."""
    carryover = []
    while new_pieces := list(islice(pieces, pool_size)):
        *completed, carryover = pack_pieces(carryover + new_pieces, limits, max_gap)
        yield from completed
    if carryover:
        yield carryover


def _build_segments(placed: list[Piece]) -> list[tuple]:
    offsets = accumulate((len(piece.ids) for piece in placed[:-1]), initial=0)
    return [
        (
            piece.doc_id,
            piece.start,
            len(piece.ids),
            piece.demand.loss_tokens,
            piece.doc_tokens,
            offset,
        )
        for piece, offset in zip(placed, offsets, strict=True)
    ]
