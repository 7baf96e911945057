"""Read and write Zstandard WARC (ISO 28500) archives: a dictionary in a skippable frame, then one frame per record.

The dictionary offsets the poor compression ratio of small frames, and any record can be decoded from its offset alone.
"""

import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import count
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    isnull,
    lit,
    raise_error,
    sha2,
    when,
    xxhash64,
)

from basketry.llm.frames import Columns, map_batches
from basketry.operators.skew import join_salted_by_column
from basketry.sources.files import FileSystem, escape_glob
from basketry.sources.scratch import materialize

ARCHIVE_SUFFIX = ".warc.zst"

# Defined by the Zstandard and WARC specs: skippable frame and dictionary magic numbers, required headers, revisit profile.
_SKIPPABLE_MAGICS = [
    number.to_bytes(4, "little") for number in range(0x184D2A50, 0x184D2A60)
]
_DICTIONARY_FRAME_MAGIC = (0x184D2A5D).to_bytes(4, "little")
_DICTIONARY_MAGIC = (0xEC30A437).to_bytes(4, "little")
_REQUIRED_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HEADER_TERMINATOR = b"\r\n\r\n"
_HEADER_LINE_PATTERN = re.compile(r"([!-9;-~]+):(.*)")
_MAX_RECORD_BYTES = 2**30
_BATCH_BYTES = 2**22
_DICTIONARY_BYTES = 2**16
_MAX_SAMPLE_PAGE_BYTES = 2**15


class _Record(NamedTuple):
    path: str
    offset: int
    error: str | None
    record_type: str | None = None
    record_id: str | None = None
    refers_to_id: str | None = None
    url: str | None = None
    headers: dict[str, str] | None = None
    payload: bytes | None = None


_RECORD_SCHEMA = (
    "path string, offset long, error string, record_type string, record_id string, refers_to_id string, url string, "
    "headers map<string, string>, payload binary"
)


def read_archives(
    spark: SparkSession, folder: str, streamed: bool = False
) -> DataFrame:
    """Return one row per record: ``path, offset, error, record_type, record_id, refers_to_id, url, headers, payload``.

    Header names are lowercased. The payload is the body for HTTP messages and the whole block otherwise. A record with
    a corrupt frame, a malformed or missing header, or a length or SHA-256 digest mismatch has only ``path``, ``offset``
    and ``error`` set, and reading continues. If frame boundaries are lost, a single error row covers the rest of the
    file. A folder without archives yields no rows.

    By default, Spark loads each archive fully into one task, from any file system it supports. With ``streamed``, the
    task opens the file through Arrow and buffers only a few records at a time, so archives can be of any size.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for file in (row for batch in batches for row in batch.to_struct_array()):
            path = file["path"].as_py()
            buffer = []
            buffered_bytes = 0
            with (
                _open_input_stream(path)
                if streamed
                else pa.BufferReader(file["content"].as_buffer())
            ) as stream:
                for record in _read_records(path, stream):
                    buffer.append(record)
                    buffered_bytes += len(record.payload or b"") + 1024
                    if buffered_bytes >= _BATCH_BYTES:
                        yield list(zip(*buffer, strict=True))
                        buffer, buffered_bytes = [], 0
            if buffer:
                yield list(zip(*buffer, strict=True))

    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=f"*{ARCHIVE_SUFFIX}", recursiveFileLookup=True
    )
    files = reader.load(escape_glob(folder)).select(
        ["path"] if streamed else ["path", "content"]
    )
    return map_batches(files, read_partition, _RECORD_SCHEMA)


def build_page_index(records: DataFrame) -> DataFrame:
    """Return ``page_id, payload_bytes, payload_digest, record_type, refers_to`` for each response and revisit record.

    A revisit takes its payload size and SHA-256 digest from the response it refers to, or nulls if that response is not
    in ``records``. An invalid record fails the job; filter on ``error`` first to skip invalid records.
    """
    raise_invalid = raise_error(
        format_string("%s at %d: %s", "path", "offset", "error")
    )
    entries = materialize(
        records.select(
            col("headers")["page-id"].try_cast("long").alias("page_id"),
            F.length("payload").cast("long").alias("payload_bytes"),
            sha2("payload", 256).alias("payload_digest"),
            when(isnull("error"), col("record_type"))
            .otherwise(raise_invalid)
            .alias("record_type"),
            coalesce("refers_to_id", "record_id").alias("source"),
        )
    )
    responses, revisits = (
        entries.filter(col("record_type") == record_type)
        for record_type in ("response", "revisit")
    )
    sources = (
        responses.dropDuplicates(["source"])
        .withColumnRenamed("page_id", "refers_to")
        .drop("record_type")
    )
    resolved = join_salted_by_column(
        revisits.select("page_id", "record_type", "source"),
        sources,
        "source",
        "page_id",
        "left",
    )
    return responses.unionByName(resolved, allowMissingColumns=True).drop("source")


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 2**25,
    max_dictionary_pages: int = 500,
) -> DataFrame:
    """Write one record per ``page_id, url, html`` row to a new folder, and return ``path, n_records, n_bytes``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is written as a
    response and the others as revisits. A null html becomes an empty payload, a null url becomes 'about:blank', a page
    with a null id is always a response, and duplicate rows are each written. The dictionary is trained on at most
    ``max_dictionary_pages`` small pages, and omitted if there are too few. Archives roll over at ``archive_bytes``.

    Tasks write to a hidden temporary file through Arrow and then rename it. Task retries produce identical files.
    """
    hadoop_fs = FileSystem(pages.sparkSession, folder)
    if hadoop_fs.exists(folder):
        raise FileExistsError(folder)
    hadoop_fs.make_folder(folder)
    folder = hadoop_fs.qualified(folder)
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    payload = coalesce(col("html").cast("binary"), lit(b""))
    pages = pages.select(
        col("page_id").cast("long"), col("url").cast("string"), payload.alias("payload")
    )
    dictionary = _train_dictionary(pages, max_dictionary_pages)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        zstd_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(dict_data=zstd_dict, write_checksum=True)
        chunks = (
            batch.slice(start, 256)
            for batch in batches
            for start in range(0, len(batch), 256)
        )
        frames = (
            compressor.compress(_format_record(date, **page))
            for chunk in chunks
            for page in chunk.to_pylist()
        )
        arrow_fs, root = _resolve_filesystem(folder)
        for file_index in count():
            if not (frame := next(frames, None)):
                return
            name = f"{TaskContext.get().partitionId():06d}-{file_index:04d}{ARCHIVE_SUFFIX}"
            tmp_path = f"{root}/_{uuid.uuid4().hex}"
            with arrow_fs.open_output_stream(
                tmp_path, compression=None, buffer_size=2**20
            ) as stream:
                if dictionary:
                    stream.write(
                        _DICTIONARY_FRAME_MAGIC
                        + len(dictionary).to_bytes(4, "little")
                        + dictionary
                    )
                n_records = 0
                while frame:
                    stream.write(frame)
                    n_records, n_bytes = n_records + 1, stream.tell()
                    frame = next(frames, None) if n_bytes < archive_bytes else None
            arrow_fs.move(tmp_path, f"{root}/{name}")
            yield [f"{folder}/{name}"], [n_records], [n_bytes]

    hashed_pages = pages.withColumn("digest", sha2("payload", 256))
    hashed_pages = hashed_pages.join(
        _find_revisits(hashed_pages, min_revisit_bytes), ["page_id", "digest"], "left"
    )
    sorted_pages = hashed_pages.sortWithinPartitions("page_id", "digest", "url")
    return materialize(
        map_batches(
            sorted_pages, write_partition, "path string, n_records long, n_bytes long"
        )
    )


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return ``page_id, digest, original`` for pages with a duplicate payload. Shuffles digests, not payloads."""
    digests = materialize(
        pages.filter(F.length("payload") >= min_bytes).select("page_id", "digest")
    )
    id_ranges = digests.groupBy("digest").agg(
        F.min("page_id").alias("original"), F.max("page_id").alias("last")
    )
    originals = id_ranges.filter(col("original") < col("last")).drop("last")
    duplicates = join_salted_by_column(digests, originals, "digest", "page_id")
    return materialize(duplicates.filter(col("page_id") > col("original")).distinct())


def _train_dictionary(pages: DataFrame, max_pages: int) -> bytes | None:
    small_pages = pages.filter(F.length("payload").between(1, _MAX_SAMPLE_PAGE_BYTES))
    # Find the rank cutoff in a first pass, so that tasks send only sampled pages rather than their local top N.
    rank = xxhash64("page_id", "url", F.length("payload"))
    cutoff = (
        small_pages.select(rank.alias("rank"))
        .orderBy("rank")
        .limit(max_pages)
        .agg(F.max("rank"))
        .first()[0]
    )
    sample = (
        small_pages.filter(rank <= lit(cutoff))
        .select("payload")
        .orderBy("payload")
        .take(max_pages)
    )
    try:
        return zstandard.train_dictionary(
            _DICTIONARY_BYTES, [bytes(row[0]) for row in sample], k=256, d=8
        ).as_bytes()
    except zstandard.ZstdError:
        return None


def _format_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    original: int | None,
) -> bytes:
    def make_record_id(target_page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{target_page_id}/{digest}').urn}>"

    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    block = http_header + payload if original is None else http_header
    headers = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe="%/:?#[]@!$&'()*+,;="),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original is not None:
        headers |= {
            "WARC-Refers-To": make_record_id(original),
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Truncated": "length",
        }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return _HEADER_TERMINATOR.join(["\r\n".join(lines).encode(), block, b""])


def _read_records(path: str, stream: BinaryIO) -> Iterator[_Record]:
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    try:
        while frame := _read_next_frame(stream):
            if frame.startswith(zstandard.FRAME_HEADER):
                try:
                    yield _Record(
                        path,
                        offset,
                        None,
                        *_parse_record(_decompress_frame(decompressor, frame)),
                    )
                except (ValueError, zstandard.ZstdError) as exc:
                    yield _Record(path, offset, str(exc))
            elif offset == 0 and frame.startswith(_DICTIONARY_FRAME_MAGIC):
                content = (
                    _decompress_frame(decompressor, frame[8:])
                    if frame.startswith(zstandard.FRAME_HEADER, 8)
                    else frame[8:]
                )
                if not content.startswith(_DICTIONARY_MAGIC):
                    raise ValueError("the leading frame holds no dictionary")
                decompressor = zstandard.ZstdDecompressor(
                    zstandard.ZstdCompressionDict(content)
                )
            offset += len(frame)
    except (ValueError, zstandard.ZstdError) as exc:
        yield _Record(path, offset, f"unreadable from here: {exc}")


def _read_next_frame(stream: BinaryIO) -> bytes:
    """Read one frame using its block header lengths (RFC 8878), so corrupt content does not affect later frames."""
    parts = [stream.read(4)]

    def read_exact(size: int) -> bytes:
        parts.append(stream.read(min(size, _MAX_RECORD_BYTES)))
        if len(parts[-1]) < size:
            raise ValueError("the file ends inside a frame")
        return parts[-1]

    if parts[0] in _SKIPPABLE_MAGICS:
        read_exact(int.from_bytes(read_exact(4), "little"))
    elif parts[0] == zstandard.FRAME_HEADER:
        descriptor, is_last = read_exact(1), False
        read_exact(zstandard.frame_header_size(parts[0] + descriptor) - 5)
        while not is_last:
            block_header = int.from_bytes(read_exact(3), "little")
            is_last = block_header & 1
            is_rle = block_header >> 1 & 3 == 1
            read_exact(1 if is_rle else block_header >> 3)
        has_checksum = descriptor[0] & 4
        read_exact(4 if has_checksum else 0)
    elif parts[0]:
        raise ValueError("not a Zstandard frame")
    return b"".join(parts)


def _decompress_frame(decompressor: zstandard.ZstdDecompressor, frame: bytes) -> bytes:
    if not 0 <= zstandard.frame_content_size(frame) <= _MAX_RECORD_BYTES:
        raise ValueError("the frame states no size, or more than a row can hold")
    return decompressor.decompress(frame)


def _parse_record(record: bytes) -> tuple:
    raw_headers, _, rest = record.partition(_HEADER_TERMINATOR)
    version, *lines = re.sub(r"\r\n[ \t]+", " ", raw_headers.decode()).split("\r\n")
    if version not in ("WARC/1.0", "WARC/1.1"):
        raise ValueError("no WARC version line")
    headers = {}
    for line in lines:
        if not (header_match := _HEADER_LINE_PATTERN.fullmatch(line)):
            raise ValueError(f"malformed header {line[:40]!r}")
        name, value = header_match[1].lower(), header_match[2].strip()
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    if missing := [name for name in _REQUIRED_HEADERS if not headers.get(name)]:
        raise ValueError(f"missing header {missing[0]}")
    block = rest.removesuffix(_HEADER_TERMINATOR)
    length = headers["content-length"]
    if len(block) == len(rest) or not length.isdecimal() or int(length) != len(block):
        raise ValueError(f"the record does not end after its stated length of {length}")
    is_http = headers.get("content-type", "").startswith("application/http")
    payload = block.partition(_HEADER_TERMINATOR)[2] if is_http else block
    digest_match = re.fullmatch(
        "sha256:([0-9a-f]{64})", headers.get("warc-payload-digest", "")
    )
    has_full_payload = (
        headers["warc-type"] != "revisit" and "warc-truncated" not in headers
    )
    if (
        digest_match
        and has_full_payload
        and digest_match[1] != hashlib.sha256(payload).hexdigest()
    ):
        raise ValueError("the payload does not have its stated digest")
    fields = (
        headers.get(name)
        for name in ("warc-type", "warc-record-id", "warc-refers-to", "warc-target-uri")
    )
    return *fields, headers, payload


def _resolve_filesystem(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and a path within it."""
    return pyarrow.fs.FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", path), safe="/:@")
    )


def _open_input_stream(path: str) -> BinaryIO:
    arrow_fs, fs_path = _resolve_filesystem(path)
    return io.BufferedReader(
        arrow_fs.open_input_stream(fs_path, compression=None), 2**20
    )
