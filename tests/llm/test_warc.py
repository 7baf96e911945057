import hashlib
from datetime import UTC, datetime

import pytest
import zstandard

from basketry.llm.queries import WARC_ROUND_TRIP_SQL, warc_round_trip
from basketry.llm.warc import build_page_index, read_archives, write_archives
from basketry.session import create_local_df
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.corpus import generate_text

PAGES_SCHEMA = "page_id long, url string, html string"
DICTIONARY_FRAME_MAGIC = bytes.fromhex("5d2a4d18")


def make_warc_record(
    body: bytes, length: int | None = None, extra: bytes = b""
) -> bytes:
    """Build a synthetic WARC record as a third-party writer would produce it."""
    headers = (
        b"WARC/1.0\r\nWARC-Type: resource\r\nwarc-record-id: <urn:x>\r\nWARC-Date: 2026-01-01T00:00:00Z\r\n"
        + extra
    )
    return headers + b"Content-Length: %d\r\n\r\n%s\r\n\r\n" % (
        len(body) if length is None else length,
        body,
    )


def test_query_matches_sql(spark, sample_dir):
    assert_matches_sql(
        warc_round_trip(spark, sample_dir), sample_dir, WARC_ROUND_TRIP_SQL
    )


def test_query_matches_sql_on_edge_case_pages(spark, tmp_path, fragmented):
    embedded_records = make_warc_record(b"inner").decode() * 2
    htmls = [
        None,
        "",
        "x" * 99,
        "x" * 100,
        "é" * 50,
        "\r\n\r\n",
        embedded_records,
        generate_text(0, 300_000),
        *["hot" * 50] * 40,
    ] * 2
    rows = [
        (50 - i, [None, "http://a/\r\nb: é"][i % 2], html, "x")
        for i, html in enumerate(htmls)
    ]
    create_local_df(spark, rows, f"{PAGES_SCHEMA}, payload string").write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert_matches_sql(
        warc_round_trip(spark, str(tmp_path)), str(tmp_path), WARC_ROUND_TRIP_SQL
    )


def test_archives_round_trip_losslessly_with_shared_dictionary(spark, tmp_path):
    rows = [
        (
            page_id,
            f"http://example.org/{page_id}",
            f"<p>{generate_text(page_id, 200)}</p>",
        )
        for page_id in range(300)
    ]
    pages_df = create_local_df(spark, rows, PAGES_SCHEMA).coalesce(2)
    output_dir = tmp_path / "my crawl"
    written_files = write_archives(
        pages_df,
        str(output_dir),
        datetime(2026, 1, 2, tzinfo=UTC),
        archive_bytes=100_000,
    ).collect()
    assert (
        sum(file.n_records for file in written_files) == 300
        and len(written_files) == len(list(output_dir.iterdir())) > 2
    )
    for streamed in (False, True):
        records = read_archives(spark, str(output_dir), streamed).collect()
        assert (
            sorted(
                (int(r.headers["page-id"]), r.url, r.payload.decode()) for r in records
            )
            == rows
        )

    last_record = max(records, key=lambda record: record.offset)
    content = (output_dir / last_record.path.rpartition("/")[2]).read_bytes()
    assert (
        content.startswith(DICTIONARY_FRAME_MAGIC)
        and last_record.headers["warc-date"] == "2026-01-02T00:00:00Z"
    )
    dictionary = zstandard.ZstdCompressionDict(
        content[8 : 8 + int.from_bytes(content[4:8], "little")]
    )
    decompressed = zstandard.ZstdDecompressor(dictionary).decompress(
        content[last_record.offset :]
    )
    assert decompressed.startswith(b"WARC/1.1\r\n") and decompressed.endswith(
        last_record.payload + b"\r\n\r\n"
    )


def test_duplicate_rows_and_null_ids(spark, tmp_path):
    html = "x" * 200
    output_dir = str(tmp_path / "crawl")
    write_archives(
        create_local_df(
            spark,
            [(page_id, None, html) for page_id in (1, 1, 2, 2, None)],
            PAGES_SCHEMA,
        ),
        output_dir,
    )
    size_and_digest = (200, hashlib.sha256(html.encode()).hexdigest())
    expected = [
        (1, *size_and_digest, "response", None),
        (2, *size_and_digest, "revisit", 1),
    ] * 2 + [(None, *size_and_digest, "response", None)]
    assert_same_rows(
        build_page_index(read_archives(spark, output_dir)).collect(), expected
    )


def test_reader_reports_corrupt_records_and_continues(spark, tmp_path):
    dictionary = zstandard.train_dictionary(
        2048,
        [make_warc_record(generate_text(seed, 50).encode()) for seed in range(100)],
    )
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, write_checksum=True
    ).compress
    compressed_dictionary = zstandard.compress(dictionary.as_bytes())
    # Deliberately corrupted records, each paired with a substring of its expected error (None for valid records).
    frames = [
        (
            compress(
                make_warc_record(b"first", extra=b"Note: folded\r\n  over lines\r\n")
            ),
            None,
        ),
        (compress(make_warc_record(b"short", length=9)), "stated length"),
        (
            compress(make_warc_record(b"one") + make_warc_record(b"two")),
            "stated length",
        ),
        (compress(make_warc_record(b"x").replace(b"WARC/1.0", b"HTTP/1.1")), "version"),
        (
            compress(make_warc_record(b"x").replace(b"WARC-Date", b"Date")),
            "missing header warc-date",
        ),
        (compress(make_warc_record(b"x", extra=b"no colon\r\n")), "malformed"),
        (
            compress(
                make_warc_record(
                    b"x", extra=b"WARC-Payload-Digest: sha256:%s\r\n" % (b"0" * 64)
                )
            ),
            "digest",
        ),
        (compress(make_warc_record(b"x"))[:-4] + bytes(4), "checksum"),
        (
            bytes.fromhex("502a4d18 02000000 0000")
            + compress(make_warc_record(bytes(300_000))),
            None,
        ),
        (compress(make_warc_record(b"cut off"))[:-6], "ends inside a frame"),
    ]
    dictionary_frame = (
        DICTIONARY_FRAME_MAGIC
        + len(compressed_dictionary).to_bytes(4, "little")
        + compressed_dictionary
    )
    (tmp_path / "a.warc.zst").write_bytes(
        dictionary_frame + b"".join(content for content, _ in frames)
    )
    (tmp_path / "b.warc.zst").write_bytes(b"plain text")

    records_df = read_archives(spark, str(tmp_path))
    rows = records_df.orderBy("path", "offset").collect()
    for row, expected_error in zip(
        rows, [*(error for _, error in frames), "not a Zstandard frame"], strict=True
    ):
        assert expected_error in row.error if expected_error else row.error is None
    assert (rows[0].payload, rows[8].payload) == (b"first", bytes(300_000))
    assert rows[0].headers["note"] == "folded over lines"
    with pytest.raises(Exception, match=r"\.warc\.zst at \d+"):
        build_page_index(records_df)


def test_empty_table_and_existing_output_dir(spark, tmp_path):
    pages_df = create_local_df(spark, [], PAGES_SCHEMA)
    output_dir = str(tmp_path / "crawl")
    assert (
        write_archives(pages_df, output_dir).collect()
        == build_page_index(read_archives(spark, output_dir)).collect()
        == []
    )
    with pytest.raises(FileExistsError):
        write_archives(pages_df, output_dir)
