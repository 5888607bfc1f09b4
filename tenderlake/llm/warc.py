"""Write pages to WARC 1.1 archives and read them back, reassembling segmented records.

A record whose block is too long is split into a first segment and ``continuation`` records, which
may end up in different files. The reader groups the segments by origin record id, sorts them by
segment number, verifies the total length, and then decodes the HTTP chunked transfer encoding.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    isnull,
    lit,
    make_valid_utf8,
    min_by,
    sha2,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tenderlake.llm.batches import SLICE_BYTES, slice_batches
from tenderlake.operators.joins import LookupTable
from tenderlake.session import checkpoint

_CRLF = b"\r\n"
_BLANK_LINE = b"\r\n\r\n"
_HTTP_HEAD = (
    b"HTTP/1.1 200 OK\r\n"
    b"Content-Type: text/html; charset=utf-8\r\n"
    b"Transfer-Encoding: chunked\r\n\r\n"
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# WARC extension header that stores the page id.
_PAGE_ID_HEADER = "WARC-Page-ID"
_FILE_BYTES = 32 << 20
_ROWS_PER_BATCH = 500

_METADATA_FIELDS = [
    ("record_id", pa.string()),
    ("record_type", pa.string()),
    ("page_id", pa.int64()),
    ("url", pa.string()),
    ("declared_digest", pa.string()),
    ("refers_to_record", pa.string()),
]
_RECORD_SCHEMA = pa.schema(
    [*_METADATA_FIELDS, ("payload", pa.binary()), ("problem", pa.string())]
)
_SEGMENT_SCHEMA = pa.schema(
    [
        ("origin", pa.string()),
        ("number", pa.int64()),
        ("head", pa.binary()),
        ("block", pa.binary()),
    ]
)
_RECORD_DDL = (
    "record_id string, record_type string, page_id long, url string, declared_digest string, "
    "refers_to_record string, payload binary, problem string"
)

Batches = Iterator[pa.RecordBatch]


def write_archives(
    pages: DataFrame,
    output_dir: str,
    date: str = "1970-01-01T00:00:00Z",
    segment_bytes: int = 16 << 10,
    chunk_bytes: int = 4 << 10,
    min_revisit_bytes: int = 100,
) -> None:
    """Write a record per row (``page_id``, ``url``, ``html``) to gzip files in a new directory.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id gets
    a ``response`` record and the others get a ``revisit``. Record ids are deterministic and Spark
    commits the files, so task retries are idempotent.

    A null html or url is written as empty. Payloads are never truncated. A duplicate row is written
    again under the same record id; rows that differ, even if only by url, get distinct ids. A row
    with a null id is always a response. Other columns are ignored, and an empty input produces an
    archive with no records.
    """
    hashed_pages = pages.select(
        col("page_id").cast("long"),
        coalesce(make_valid_utf8("url"), lit("")).alias("url"),
        coalesce(col("html").cast("binary"), lit(b"")).alias("text"),
    ).withColumns({"digest": sha2("text", 256), "url_hash": xxhash64("url")})
    is_eligible = col("page_id").isNotNull() & (F.length("text") >= min_revisit_bytes)
    digests = checkpoint(
        hashed_pages.where(is_eligible)
        .groupBy("page_id", "digest")
        .agg(F.min("url_hash").alias("url_hash"))
    )
    canonical_pages = digests.groupBy("digest").agg(
        F.min("page_id").alias("first"),
        min_by("url_hash", "page_id").alias("first_url_hash"),
        count("*").alias("n"),
    )
    duplicate_digests = LookupTable(
        canonical_pages.where("n > 1").drop("n"), ["digest"]
    )
    duplicate_pages = duplicate_digests.join(digests.drop("url_hash"), "inner")
    revisits = LookupTable(
        duplicate_pages.where("page_id != first"), ["page_id", "digest"]
    )

    def serialize(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            records = [
                record
                for page in zip(*(column.to_pylist() for column in batch.columns))
                for record in _build_page_records(
                    *page, date, segment_bytes, chunk_bytes
                )
            ]
            yield pa.record_batch({"record": pa.array(records, pa.binary())})

    # The text writer outputs the bytes unchanged, and its line separator terminates each record.
    (
        revisits.join(hashed_pages, "left", unique=True)
        .mapInArrow(serialize, "record binary")
        .select(col("record").cast("string"))
        .write.option(
            "maxRecordsPerFile", max(1, _FILE_BYTES // max(segment_bytes, 1024))
        )
        .option("zlib.compress.level", "BEST_SPEED")
        .text(output_dir, compression="gzip", lineSep=_BLANK_LINE.decode())
    )


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the plain or gzip WARC files in ``input_dir``, returning one row per logical record.

    The columns are ``record_id``, ``record_type``, ``page_id``, ``url``, ``declared_digest``,
    ``refers_to_record``, ``payload`` and ``problem``. A corrupt record has a null payload and a
    ``problem`` of ``missing_segment``, ``wrong_total_length`` or ``bad_chunking``. A truncated file
    yields a final row with the problem ``truncated_file``.

    Only segments are shuffled; unsegmented records are decoded map-side. Segments are deduplicated
    before the shuffle, so each group holds one record no matter how many times it was archived.
    """
    files = spark.read.format("binaryFile").load(input_dir).select("content")
    unsegmented = files.mapInArrow(partial(_scan, segmented=False), _RECORD_DDL)
    segments = files.mapInArrow(
        partial(_scan, segmented=True),
        "origin string, number long, head binary, block binary",
    )
    grouped_segments = segments.groupBy("origin").agg(
        sort_array(collect_set(struct("number", "head", "block"))).alias("segments")
    )
    return unsegmented.union(
        grouped_segments.mapInArrow(_reassemble_segments, _RECORD_DDL)
    )


def index_payloads(records: DataFrame) -> DataFrame:
    """Return one row per record with the length and SHA-256 digest of its payload.

    A revisit takes both from the response it references, whose page id is ``refers_to``.
    ``problem`` may also be ``wrong_digest``, or ``missing_response`` for a revisit with a dangling
    reference. Records that were archived several times are deduplicated.
    """
    payload_stats = checkpoint(
        records.withColumn("payload_bytes", F.length("payload").cast("long"))
        .withColumn("payload_digest", sha2("payload", 256))
        .drop("payload")
        .distinct()
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    referenced_ids = payload_stats.where(is_revisit).select(
        col("refers_to_record").alias("record_id")
    )
    responses = payload_stats.join(
        referenced_ids.distinct(), "record_id", "left_semi"
    ).select(
        col("record_id").alias("refers_to_record"),
        col("page_id").alias("refers_to"),
        "payload_bytes",
        "payload_digest",
    )
    revisits = payload_stats.where(is_revisit).drop("payload_bytes", "payload_digest")
    resolved = LookupTable(
        responses.dropDuplicates(["refers_to_record"]), ["refers_to_record"]
    ).join(revisits, "left")
    problem = coalesce(
        "problem",
        when(isnull("payload_digest"), "missing_response").when(
            col("payload_digest") != col("declared_digest"), "wrong_digest"
        ),
    )
    return resolved.unionByName(
        payload_stats.where(~is_revisit), allowMissingColumns=True
    ).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url",
        problem.alias("problem"),
    )


def _make_record_id(
    page_id: int | None, url_hash: int, digest: str, segment_number: int = 1
) -> str:
    id_hash = hashlib.sha256(
        f"{page_id} {url_hash} {digest} {segment_number}".encode()
    ).digest()
    return f"<urn:uuid:{uuid.UUID(bytes=id_hash[:16], version=4)}>"


def _build_page_records(
    page_id: int | None,
    url: str,
    payload: bytes,
    digest: str,
    url_hash: int,
    canonical_page_id: int | None,
    canonical_url_hash: int | None,
    date: str,
    segment_bytes: int,
    chunk_bytes: int,
) -> Iterator[bytes]:
    """Yield the serialized WARC records of one page, each without its terminating blank line."""
    origin_id = _make_record_id(page_id, url_hash, digest)
    common_headers = {
        "WARC-Date": date,
        "WARC-Target-URI": url.replace("\r", "%0D").replace("\n", "%0A"),
    }
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": origin_id,
        **common_headers,
        _PAGE_ID_HEADER: page_id,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if canonical_page_id is not None:
        response_id = _make_record_id(canonical_page_id, canonical_url_hash, digest)
        revisit_headers = {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": response_id,
        }
        yield _serialize_record(
            headers | revisit_headers | {"WARC-Type": "revisit"}, _HTTP_HEAD
        )
        return
    chunks = (
        payload[offset : offset + chunk_bytes]
        for offset in range(0, len(payload), chunk_bytes)
    )
    block = b"".join(
        [_HTTP_HEAD, *(b"%x\r\n%b\r\n" % (len(c), c) for c in chunks), b"0\r\n\r\n"]
    )
    if len(block) <= segment_bytes:
        yield _serialize_record(headers, block)
        return
    for segment_number, offset in enumerate(range(0, len(block), segment_bytes), 1):
        if segment_number > 1:
            is_last = offset + segment_bytes >= len(block)
            headers = {
                "WARC-Type": "continuation",
                "WARC-Record-ID": _make_record_id(
                    page_id, url_hash, digest, segment_number
                ),
                **common_headers,
                "WARC-Segment-Origin-ID": origin_id,
                "WARC-Segment-Total-Length": len(block) if is_last else None,
            }
        yield _serialize_record(
            headers | {"WARC-Segment-Number": segment_number},
            block[offset : offset + segment_bytes],
        )


def _serialize_record(headers: dict, block: bytes) -> bytes:
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode() + block


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    """Parse the headers after the first line into a dict keyed by lowercase name."""
    pairs = (
        line.partition(":")
        for line in raw_headers.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in pairs}


def _parse_int(text: str | None) -> int | None:
    digits = (text or "").removeprefix("-")
    is_valid = (
        digits.isascii()
        and digits.isdigit()
        and len(digits) < 20
        and abs(int(text)) < 1 << 63
    )
    return int(text) if is_valid else None


def _iter_decompressed(
    content: memoryview, read_size: int = 1 << 16
) -> Iterator[bytes]:
    """Yield a file's bytes in chunks, decompressing gzip (including multi-member) if detected."""
    decompressor = zlib.decompressobj(31) if content[:2] == b"\x1f\x8b" else None
    for offset in range(0, len(content), read_size):
        data = bytes(content[offset : offset + read_size])
        while decompressor and data:
            decompressor = zlib.decompressobj(31) if decompressor.eof else decompressor
            yield decompressor.decompress(data)
            data = decompressor.unused_data
        yield data
    if decompressor and not decompressor.eof:
        raise EOFError


def _split_records(
    content: memoryview,
) -> Iterator[tuple[bytes, dict[str, str], bytes]]:
    """Yield the raw headers, parsed headers and content block of each record.

    Raises ``EOFError`` if the file is truncated or malformed.
    """
    buffer = bytearray()
    for data in _iter_decompressed(content):
        buffer += data
        while (header_end := buffer.find(_BLANK_LINE)) >= 0:
            raw_headers = bytes(buffer[:header_end])
            headers = _parse_headers(raw_headers)
            length = _parse_int(headers.get("content-length"))
            if not raw_headers.startswith(b"WARC/") or length is None or length < 0:
                raise EOFError
            if len(buffer) < header_end + length + 8:
                break
            yield raw_headers, headers, bytes(
                buffer[header_end + 4 : header_end + 4 + length]
            )
            del buffer[: header_end + length + 8]
    if buffer:
        raise EOFError


def _decode_chunked(body: bytes) -> bytes:
    """Decode a chunked HTTP body, skipping chunk extensions and trailers.

    Raises ``ValueError`` if the framing is invalid.
    """
    chunks, offset = [], 0
    while True:
        line_end = body.index(_CRLF, offset)
        size = int(body[offset:line_end].partition(b";")[0], 16)
        if size == 0:
            return b"".join(chunks)
        offset = line_end + size + 4
        if size < 0 or body[offset - 2 : offset] != _CRLF:
            raise ValueError("a chunk has the wrong size")
        chunks.append(body[line_end + 2 : offset - 2])


def _decode_record(
    headers: dict[str, str], block: bytes | None, problem: str | None = None
) -> tuple:
    """Decode a logical record into a row matching ``_RECORD_SCHEMA``."""
    record_type = headers.get("warc-type")
    digest_match = re.fullmatch(
        "sha256:([0-9a-f]{64})", headers.get("warc-payload-digest", "")
    )
    payload = None if record_type == "revisit" else block
    if payload is not None and headers.get("content-type", "").startswith(
        "application/http"
    ):
        http_headers, _, payload = block.partition(_BLANK_LINE)
        if (
            "chunked"
            in _parse_headers(http_headers).get("transfer-encoding", "").lower()
        ):
            try:
                payload = _decode_chunked(payload)
            except ValueError:
                payload, problem = None, "bad_chunking"
    return (
        headers.get("warc-record-id"),
        record_type,
        _parse_int(headers.get(_PAGE_ID_HEADER.lower())),
        headers.get("warc-target-uri"),
        digest_match and digest_match[1],
        headers.get("warc-refers-to"),
        payload,
        problem,
    )


def _batch_rows(rows: Iterator[tuple], schema: pa.Schema) -> Batches:
    """Group rows into Arrow batches, flushing at the row or byte limit to bound memory usage."""

    def next_chunk() -> Iterator[tuple]:
        n_bytes = 0
        for row in islice(rows, _ROWS_PER_BATCH):
            yield row
            n_bytes += sum(len(value) for value in row if isinstance(value, bytes))
            if n_bytes >= SLICE_BYTES:
                return

    while chunk := list(next_chunk()):
        yield pa.record_batch(list(map(list, zip(*chunk))), schema=schema)


def _scan(batches: Batches, segmented: bool) -> Batches:
    """Scan WARC files for segments if ``segmented`` is true, otherwise for unsegmented records."""

    def parse_file(content: memoryview) -> Iterator[tuple]:
        try:
            for raw_headers, headers, block in _split_records(content):
                segment_number = _parse_int(headers.get("warc-segment-number"))
                if segmented and segment_number is not None:
                    origin_id = headers.get(
                        "warc-segment-origin-id", headers.get("warc-record-id")
                    )
                    yield origin_id, segment_number, raw_headers, block
                elif not segmented and segment_number is None:
                    yield _decode_record(headers, block)
        except (EOFError, zlib.error):
            if not segmented:
                yield _decode_record({}, None, "truncated_file")

    contents = (
        memoryview(c.as_buffer()).cast("B")
        for batch in batches
        for c in batch["content"]
    )
    rows = (row for content in contents for row in parse_file(content))
    return _batch_rows(rows, _SEGMENT_SCHEMA if segmented else _RECORD_SCHEMA)


def _reassemble_segments(batches: Batches) -> Batches:
    def reassemble(origin_id: str, segments: list[dict]) -> tuple:
        by_number = {segment["number"]: segment for segment in segments}
        headers = (
            _parse_headers(by_number[1]["head"])
            if 1 in by_number
            else {"warc-record-id": origin_id}
        )
        total_length = _parse_int(
            _parse_headers(segments[-1]["head"]).get("warc-segment-total-length")
        )
        if total_length is None or list(by_number) != list(
            range(1, len(by_number) + 1)
        ):
            return _decode_record(headers, None, "missing_segment")
        block = b"".join(segment["block"] for segment in by_number.values())
        if len(block) != total_length:
            return _decode_record(headers, None, "wrong_total_length")
        return _decode_record(headers, block)

    groups = (
        pair for batch in batches for pair in zip(batch["origin"], batch["segments"])
    )
    return _batch_rows(
        (
            reassemble(origin_id.as_py(), segments.as_py())
            for origin_id, segments in groups
        ),
        _RECORD_SCHEMA,
    )
