"""Five-stage pipeline from raw documents to packed training sequences. ``run(spark, sf_dir)`` runs all stages.

Each stage takes a session, the previous stage's output, and the directory of the other input tables. All stages except
the last preserve the input columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    least,
    length,
    lit,
    sqrt,
    struct,
    when,
)

from basketry.llm.decontamination import find_overlap_spans
from basketry.llm.frames import ROW_KEY, join_doc_results
from basketry.llm.language import (
    UNDETERMINED_LANGUAGE,
    identify_language,
    fit_prototypes,
)
from basketry.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from basketry.llm.queries import pack_document_pieces, read_table
from basketry.llm.simhash import find_near_duplicate_groups
from basketry.sources.scratch import materialize, materialize_with_cleanup

# Text in an unknown language scores at most about 0.3 against a known language with the same alphabet. Short texts have
# few trigrams and score low even in their own language, so the threshold scales with sqrt(length) up to this value.
MIN_LANGUAGE_SCORE = 0.33
FULL_THRESHOLD_CHARS = 800


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit language prototypes on the labelled documents and drop the documents that match none of them.

    Texts that are null or contain no letters are dropped. A null label or id does not exclude a row, and duplicate rows
    are kept or dropped together. If no document is labelled, no language is known and the result is empty.
    """
    threshold = MIN_LANGUAGE_SCORE * sqrt(
        least(length("text") / FULL_THRESHOLD_CHARS, lit(1.0))
    )
    scored_df = identify_language(_nest_columns(docs), fit_prototypes(docs))
    return _unnest_columns(
        scored_df.filter(
            (col("lang_pred") != UNDETERMINED_LANGUAGE) & (col("score") >= threshold)
        )
    )


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove long lines that occur in five or more documents, and update ``n_chars``.

    All rows are kept, even if their text becomes empty. Rows with a null id or text are unchanged, and duplicate rows
    count as one document.
    """
    cleaned_df = apply_bitmaps(_nest_columns(docs), build_keep_bitmaps(docs))
    n_chars = when(col("n_dropped") > 0, length("text")).otherwise(col("row.n_chars"))
    return _unnest_columns(
        cleaned_df.withColumn("row", col("row").withField("n_chars", n_chars))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash group.

    Null and empty texts form a single group. Duplicate rows are reduced to one. Rows with a null id belong to no group
    and are always kept.
    """
    groups_df = find_near_duplicate_groups(docs).dropna()
    doc_groups_df = groups_df.groupBy("doc_id").agg(
        F.min("component_id").alias("keeper"), count("*").alias("n_rows")
    )
    is_canonical = col("doc_id") == col("keeper")
    duplicates_df = materialize(
        doc_groups_df.filter(~is_canonical | (col("n_rows") > 1))
    )
    nested_df = _nest_columns(docs)
    deduped_df = nested_df.join(duplicates_df, "doc_id", "left_anti")
    if not (canonical_duplicates_df := duplicates_df.filter(is_canonical)).isEmpty():
        deduped_df = deduped_df.union(
            nested_df.join(
                canonical_duplicates_df, "doc_id", "left_semi"
            ).dropDuplicates(["doc_id"])
        )
    return _unnest_columns(deduped_df)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table.

    Null and empty texts are kept. Rows are matched by text regardless of id, so duplicates are kept or dropped together.
    """
    spans_df = find_overlap_spans(docs, read_table(spark, sf_dir, "benchmark"))
    span_counts_df = materialize(
        spans_df.groupBy(*ROW_KEY).agg(count("*").alias("n_passages"))
    )
    return _unnest_columns(
        join_doc_results(_nest_columns(docs), span_counts_df).filter(
            isnull("n_passages")
        )
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ``ids``, ``sequence_id`` and ``offset`` in the training data.

    All rows are packed, including duplicates and null ids. A null or empty text yields only the end-of-text token.
    """
    return pack_document_pieces(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_shared_lines),
    ("simhash_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each result is materialized as Parquet in the shared checkpoint directory and deleted once the next one is written.
    """

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return read_table(spark, sf_dir, "documents")
        *upstream_stages, (_, stage) = stages
        return materialize_with_cleanup(
            spark, lambda: stage(spark, run_stages(upstream_stages), sf_dir)
        )

    return run_stages(STAGES)


def _nest_columns(docs: DataFrame) -> DataFrame:
    """Select ``doc_id, text`` and nest the rest in a ``row`` struct to avoid collisions with operator output columns."""
    return docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
    )


def _unnest_columns(nested_df: DataFrame) -> DataFrame:
    return nested_df.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")
