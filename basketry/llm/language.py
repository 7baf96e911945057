"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter has a fixed random vector of +1 and -1. A trigram's vector is the element-wise product (binding) of its
letter vectors, each rotated by its position. A text's profile is the sum (bundling) of its trigram vectors, and a
language's prototype is that sum over all of its texts. The prediction is the language whose prototype has the highest
cosine similarity to the text's profile.

Trigrams are weighted by the square root of their count, so a frequently repeated word or text cannot dominate a profile.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, sort_array, struct

from basketry.llm.frames import (
    Columns,
    map_batches,
    slice_batches,
    text_column,
    with_text_columns,
)
from basketry.llm.words import normalize_code_points, splitmix64

UNDETERMINED_LANGUAGE = "und"

_BITS_PER_LETTER = 21
_TEXTS_PER_SLICE = 96
_TRIGRAMS_PER_BLOCK = 1024


@dataclass(frozen=True)
class LanguagePrototypes:
    """Sorted language labels, with one L2-normalized row of ``vectors`` per language."""

    languages: tuple[str, ...]
    vectors: np.ndarray


def fit_prototypes(
    labelled_docs: DataFrame, dimensions: int = 2048, max_languages: int = 2000
) -> LanguagePrototypes:
    """Fit one prototype per ``lang`` from the trigrams of ``text``. Rows with no label or no letters are ignored.

    Only the final vectors are collected to the driver. To bound the model size, more than ``max_languages`` distinct
    labels raise ``ValueError``.
    """
    if dimensions % 64 or dimensions < 256:
        raise ValueError("dimensions must be a multiple of 64, and at least 256")

    def compute_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for language, counts in batch.to_pandas().groupby("lang"):
                vector = _sum_trigram_vectors(
                    _compute_integer_weights(counts["n"].to_numpy()[None]),
                    counts["trigram"].to_numpy(),
                    dimensions,
                )
                yield [language] * dimensions, np.arange(dimensions), vector[0]

    texts = (
        labelled_docs.select(col("lang").cast("string"), text_column())
        .toDF("lang", "text")
        .dropna()
    )
    counts = map_batches(
        texts, _count_trigrams_by_language, "lang string, trigram long, n long"
    )
    totals = counts.groupBy("lang", "trigram").agg(F.sum("n").alias("n"))
    rows = (
        map_batches(
            totals, compute_partial_sums, "lang string, dimension long, value double"
        )
        .groupBy("lang", "dimension")
        .agg(F.sum("value").alias("value"))
        .groupBy("lang")
        .agg(
            sort_array(collect_list(struct("dimension", "value")))["value"].alias(
                "vector"
            )
        )
        .orderBy("lang")
        .take(max_languages + 1)
    )
    if len(rows) > max_languages:
        raise ValueError(f"more than {max_languages} different language labels")
    vectors = np.array([row.vector for row in rows]).reshape(len(rows), dimensions)
    return LanguagePrototypes(tuple(row.lang for row in rows), _l2_normalize(vectors))


def identify_language(docs: DataFrame, prototypes: LanguagePrototypes) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the cosine similarity to that language's prototype, clipped at 0.

    Each row is classified independently on its full text, so ids and duplicates have no effect. Ties resolve to the
    first language in sorted order. A text that is null or has no letters gets 'und' and a score of 0, as does every
    text if ``prototypes`` is empty.
    """
    broadcast_prototypes = docs.sparkSession.sparkContext.broadcast(prototypes)

    def predict(texts: pa.Array) -> Columns:
        languages = broadcast_prototypes.value.languages
        vectors = broadcast_prototypes.value.vectors
        if not languages:
            return [UNDETERMINED_LANGUAGE] * len(texts), np.zeros(len(texts))
        counts, trigrams = _build_trigram_matrix(texts, np.arange(len(texts)))
        profiles = _sum_trigram_vectors(
            _compute_integer_weights(counts.astype(np.float32)),
            trigrams,
            vectors.shape[1],
        )
        similarities = (_l2_normalize(profiles) @ vectors.T).round(9)
        predictions = np.where(
            counts.any(axis=1),
            np.array(languages, object)[similarities.argmax(axis=1)],
            UNDETERMINED_LANGUAGE,
        )
        return predictions, similarities.max(axis=1).clip(0, 1)

    return with_text_columns(
        docs, predict, "lang_pred string, score double", _TEXTS_PER_SLICE
    )


def _count_trigrams_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        partial_counts = []
        for chunk in slice_batches([batch], max_rows=_TEXTS_PER_SLICE):
            labels = chunk["lang"].dictionary_encode()
            counts, trigrams = _build_trigram_matrix(
                chunk["text"], labels.indices.to_numpy()
            )
            row, column = counts.nonzero()
            nonzero_counts = {
                "lang": labels.dictionary.take(row),
                "trigram": trigrams[column],
                "n": counts[row, column],
            }
            partial_counts.append(pa.table(nonzero_counts))
        totals = (
            pa.concat_tables(partial_counts)
            .group_by(["lang", "trigram"], use_threads=False)
            .aggregate([("n", "sum")])
        )
        yield [totals[name].combine_chunks() for name in ("lang", "trigram", "n_sum")]


def _build_trigram_matrix(
    texts: pa.Array, row_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a trigram count matrix, where text i contributes to row ``row_indices[i]``, and each column's trigram.

    Each letter yields one trigram: the letter and its two neighbours packed into an integer. 0 marks a word boundary.
    """
    code_points, starts = normalize_code_points(texts, digits=False)
    code_points = code_points.astype(np.int64)
    letter_indices = np.flatnonzero(code_points[1:-1])
    packed = (
        code_points[:-2] << 2 * _BITS_PER_LETTER
        | code_points[1:-1] << _BITS_PER_LETTER
        | code_points[2:]
    )[letter_indices]
    dict_encoded = pa.array(packed).dictionary_encode()
    n_rows = int(row_indices.max()) + 1
    n_cols = len(dict_encoded.dictionary)
    row_offsets = np.repeat(
        row_indices.astype(np.int64) * n_cols,
        np.diff(np.searchsorted(letter_indices, starts - 1)),
    )
    counts = np.bincount(
        row_offsets + dict_encoded.indices.to_numpy(), minlength=n_rows * n_cols
    )
    return counts.reshape(n_rows, n_cols), dict_encoded.dictionary.to_numpy()


def _compute_integer_weights(counts: np.ndarray) -> np.ndarray:
    """Return scaled square-root weights, rounded to integers so that sums do not depend on order or partitioning."""
    return np.rint(4 * np.sqrt(counts))


def _sum_trigram_vectors(
    weights: np.ndarray, trigrams: np.ndarray, dimensions: int
) -> np.ndarray:
    """Return the weighted sum of the trigram vectors for each row of ``weights``."""
    negative_weights = np.zeros((len(weights), dimensions))
    for start in range(0, len(trigrams), _TRIGRAMS_PER_BLOCK):
        block = slice(start, start + _TRIGRAMS_PER_BLOCK)
        negative_weights += weights[:, block] @ _encode_trigrams(
            trigrams[block], dimensions
        ).astype(weights.dtype)
    return weights.sum(axis=1, keepdims=True, dtype=np.float64) - 2 * negative_weights


def _encode_trigrams(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Return the trigram vectors as bits. A set bit represents -1, so multiplication becomes XOR."""
    lanes = np.arange(dimensions // 64)
    packed_vectors = np.zeros((len(trigrams), len(lanes)), np.uint64)
    for position in range(3):
        letters, inverse = np.unique(
            trigrams >> position * _BITS_PER_LETTER & 2**_BITS_PER_LETTER - 1,
            return_inverse=True,
        )
        packed_vectors ^= np.roll(
            splitmix64(letters[:, None] * len(lanes) + lanes), position, axis=1
        )[inverse]
    return np.unpackbits(packed_vectors.view(np.uint8), axis=1)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
