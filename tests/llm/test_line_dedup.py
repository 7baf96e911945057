import random

from pyspark.sql.functions import lit, spark_partition_id

from basketry.llm.line_dedup import apply_bitmaps, build_keep_bitmaps, sort_line_keys
from basketry.llm.queries import LINE_DEDUP_SQL, line_dedup
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

FOOTER = "all rights reserved by whoever made this page"


def test_query_matches_sql(spark, larger_sample_dir):
    assert_matches_sql(
        line_dedup(spark, larger_sample_dir), larger_sample_dir, LINE_DEDUP_SQL
    )


def test_query_matches_sql_across_batch_and_partition_boundaries(
    spark, tmp_path, fragmented
):
    rng = random.Random(1)
    variants = [
        FOOTER,
        FOOTER.upper(),
        f" \t{FOOTER}\r",
        f"\u00a0{FOOTER}",
        "é" * 39,
        "é" * 40,
        "É" * 40,
        "😀" * 39,
        "",
    ]
    lines = [*variants * 20, *(generate_text(seed, 12) for seed in range(200))]
    texts = [
        *EDGE_CASE_TEXTS,
        *("\n".join(rng.choices(lines, k=rng.randint(1, 16))) for _ in range(200)),
    ]
    documents(spark, enumerate(texts, -50)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_matches_sql(line_dedup(spark, str(tmp_path)), str(tmp_path), LINE_DEDUP_SQL)


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    text = f"a\n{FOOTER}\n{FOOTER}\nb\n{FOOTER}"
    double_footer = f"{FOOTER}\n{FOOTER}"
    rows = [
        (1, text),
        (1, text),
        (1, "c\nd"),
        (2, FOOTER),
        (3, double_footer),
        (None, text),
        (4, None),
    ]
    docs = documents(
        spark, [(*row, "x", "y") for row in rows], "keep string, text_hash string"
    )
    assert build_keep_bitmaps(docs, min_docs=4).collect() == []
    result_df = apply_bitmaps(docs, build_keep_bitmaps(docs, min_docs=3))
    assert result_df.columns == [
        "doc_id",
        "text",
        "text_hash",
        "keep",
        "n_lines",
        "n_dropped",
    ]
    assert_same_rows(
        result_df.drop("text_hash").collect(),
        [
            *[(1, "a\nb", [1, 3, 4, 5], 5, 3)] * 2,
            (1, "c\nd", [], 2, 0),
            (2, "", [0, 1], 1, 1),
            (3, double_footer, [], 2, 0),
            (None, text, [], 5, 0),
            (4, None, [], 1, 0),
        ],
    )


def test_heavily_duplicated_row_does_not_skew_range_partitions(spark, fragmented):
    duplicates_df = spark.range(0, 6000, numPartitions=10).select(
        lit(1).alias("doc_id"), lit(FOOTER).alias("text")
    )
    docs = duplicates_df.union(documents(spark, [(2, FOOTER)]))
    partition_sizes = [
        size
        for _, size in sort_line_keys(docs)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 6001 and max(partition_sizes) < 2000
    assert build_keep_bitmaps(docs, min_docs=3).collect() == []
    assert build_keep_bitmaps(docs, min_docs=2).drop("text_hash").collect() == [
        (1, [0, 1])
    ]


def test_handles_very_long_document(spark):
    docs = documents(
        spark, [(1, "\n".join(f"{i}\n{FOOTER}" for i in range(100_000))), (2, FOOTER)]
    )
    row = (
        apply_bitmaps(docs, build_keep_bitmaps(docs, min_docs=2))
        .filter("doc_id = 1")
        .first()
    )
    assert (row.n_lines, row.n_dropped, row.text) == (
        200_000,
        100_000,
        "\n".join(map(str, range(100_000))),
    )


def test_empty_table(spark):
    docs = documents(spark, [])
    assert apply_bitmaps(docs, build_keep_bitmaps(docs)).collect() == []
