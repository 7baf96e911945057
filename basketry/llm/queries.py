"""Queries that run each operator with production settings, given a SparkSession and a directory of Parquet tables.

The results are audit tables: one narrow row per input row, with digests in place of text and token ids. Where a result
can be expressed in plain SQL, the constant above the function holds a DuckDB reference query for the tests to compare
against.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    crc32,
    get,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from basketry.llm.decontamination import mark_contaminated
from basketry.llm.embedding_dedup import find_embedding_duplicates
from basketry.llm.language import identify_language, fit_prototypes
from basketry.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from basketry.llm.packing import SequenceLimits, pack_examples, explode_segments
from basketry.llm.simhash import find_near_duplicate_groups
from basketry.llm.token_counts import compute_length_histogram
from basketry.llm.toxicity import fit_severity_model, predict_severity
from basketry.llm.warc import build_page_index, read_archives, write_archives
from basketry.sources.files import escape_glob
from basketry.sources.scratch import scratch_path

TOKENIZER_NAME = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1

# All document tokens count toward the loss. A document may be split to avoid more than DOCUMENT_MAX_GAP padding tokens.
DOCUMENT_LIMITS = SequenceLimits(tokens=2048, segments=128, loss_tokens=2048)
DOCUMENT_MAX_GAP = 8


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{escape_glob(data_dir.rstrip('/'))}/{name}.parquet")


def get_tokenizer_path(
    name: str = TOKENIZER_NAME, tokenizer_dir: str | None = None
) -> str:
    """Return the path of a tokenizer in ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment variable."""
    if not (tokenizer_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(tokenizer_dir, name)


def pack_document_pieces(docs: DataFrame) -> DataFrame:
    """Pack documents for pre-training and return one row per segment, with its position and token ids."""
    sequences = pack_examples(
        docs,
        get_tokenizer_path(),
        END_OF_DOCUMENT_ID,
        DOCUMENT_LIMITS,
        max_gap=DOCUMENT_MAX_GAP,
    )
    return explode_segments(sequences)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training to measure accuracy."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))
    predictions = identify_language(docs, fit_prototypes(docs.filter(~is_held_out)))
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the document length histogram, with totals, quantiles and the tokens kept at each truncation length."""
    return compute_length_histogram(
        read_table(spark, data_dir, "documents"), get_tokenizer_path()
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document segment in the packed training sequences."""
    return pack_document_pieces(read_table(spark, data_dir, "documents")).drop("ids")


WARC_ROUND_TRIP_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest FROM pages
), sourced AS (
    SELECT *, nullif(min(page_id) FILTER (payload_bytes >= 100) OVER (PARTITION BY payload_digest), page_id) AS source
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(source IS NULL, 'response', 'revisit') AS record_type,
       source AS refers_to
FROM sourced
"""


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives in scratch storage, read them back and build a page index."""
    archive_dir = scratch_path(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    return build_page_index(read_archives(spark, archive_dir))


LINE_DEDUP_SQL = """
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), lines AS (
    SELECT doc_id, unnest(lines) AS line, unnest(range(len(lines))) AS line_no FROM split
), keyed AS (
    SELECT *, translate(trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM lines
), common AS (
    SELECT line_key, max(doc_id) AS keeper FROM keyed
    WHERE length(line_key) >= 40 GROUP BY line_key HAVING count(DISTINCT doc_id) >= 5
), judged AS (
    SELECT doc_id, line, line_no, coalesce(doc_id = keeper, true) AS stays FROM keyed LEFT JOIN common USING (line_key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (NOT stays) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (stays), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate frequent lines, returning each document's line counts and a digest of its remaining text."""
    docs = read_table(spark, data_dir, "documents")
    digest = sha2(coalesce("text", lit("")), 256).alias("kept_sha256")
    return apply_bitmaps(docs, build_keep_bitmaps(docs)).select(
        "doc_id", "n_lines", "n_dropped", digest
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings into connected components, linking pairs with a cosine similarity of at least 0.9."""
    return find_embedding_duplicates(read_table(spark, data_dir, "embeddings"))


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark passages, reporting the overlap size and the first matching item."""
    marked = mark_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    overlap_chars = aggregate(
        "overlaps",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return marked.select(
        "doc_id",
        "contaminated",
        size("overlaps").cast("long").alias("n_passages"),
        overlap_chars.alias("overlap_chars"),
        get("overlaps", 0)["item_id"].alias("first_item"),
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade each document: 0 is non-toxic, 1 is toxic, and 2 is the upper half of toxic by toxic-feature density."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").select(
        "doc_id", col("toxic").alias("grade")
    )
    predictions = predict_severity(docs, fit_severity_model(docs, labels, top_levels=2))
    return predictions.select(
        "doc_id", (col("grade") > 0).alias("toxic"), "p_toxic", "severity", "grade"
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components, linking fingerprints within a Hamming distance of 3."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))
