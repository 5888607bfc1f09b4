"""Tests for reading and writing WARC archives. The corrupt archives are synthetic."""

import gzip
import hashlib
import http.client
import io
from collections import defaultdict
from types import SimpleNamespace

import pyarrow as pa

from tenderlake.llm import queries, queries_sql
from tenderlake.llm.batches import SLICE_BYTES
from tenderlake.llm.warc import _scan, index_payloads, read_archives, write_archives
from tests.llm.corpus import (
    assert_matches_sql,
    collect_by_id,
    generate_text,
    with_conflicting_columns,
)

PAGE_SCHEMA = "page_id long, url string, html string"
CHUNKED_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n"


def record(block, **fields):
    warc_headers = "".join(
        f"WARC-{name.replace('_', '-')}: {value}\r\n" for name, value in fields.items()
    )
    content_headers = (
        f"Content-Type: application/http\r\nContent-Length: {len(block)}\r\n"
    )
    return (
        f"WARC/1.1\r\n{warc_headers}{content_headers}\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def make_segmented_records(record_id, block, total_length=None):
    continuation = {"Type": "continuation", "Segment_Origin_ID": record_id}
    return [
        record(block[:20], Type="response", Record_ID=record_id, Segment_Number=1),
        record(block[20:55], **continuation, Segment_Number=2),
        record(
            block[55:],
            **continuation,
            Segment_Number=3,
            Segment_Total_Length=total_length or len(block),
        ),
    ]


def read_with_stdlib(archive):
    """Return response payloads by page ID, parsed with the standard library's HTTP client."""
    stream = io.BytesIO(archive)
    segments = defaultdict(dict)
    page_ids = {}
    while stream.readline():
        headers = http.client.parse_headers(stream)
        origin_id = headers.get("WARC-Segment-Origin-ID", headers["WARC-Record-ID"])
        segment_number = int(headers.get("WARC-Segment-Number", 1))
        segments[origin_id][segment_number] = stream.read(
            int(headers["Content-Length"])
        )
        assert stream.read(4) == b"\r\n\r\n"
        if headers["WARC-Type"] == "response":
            page_ids[origin_id] = headers["WARC-Page-ID"] and int(
                headers["WARC-Page-ID"]
            )

    def read_payload(origin_id):
        block = b"".join(segment for _, segment in sorted(segments[origin_id].items()))
        response = http.client.HTTPResponse(
            SimpleNamespace(makefile=lambda _: io.BytesIO(block))
        )
        response.begin()
        return response.read()

    return {page_id: read_payload(origin_id) for origin_id, page_id in page_ids.items()}


def test_pages_round_trip_byte_for_byte(spark, crowded, tmp_path):
    edge_case = "é😀\r\n\r\nWARC/1.1\r\n0\r\n\r\n\x00" * 30
    htmls = [
        None,
        "",
        "x" * 99,
        "x" * 99,
        "y" * 100,
        "y" * 100,
        edge_case,
        edge_case,
        generate_text(1, 40_000),
    ]
    rows = [
        (i, None if i == 1 else f"http://e.org/{i}\r\nX: é", h)
        for i, h in enumerate(htmls)
    ]
    pages_df = spark.createDataFrame(
        [*rows, rows[8], rows[2], (None, "u", "y" * 100)], PAGE_SCHEMA
    )
    archive_dir = str(tmp_path / "warc")
    write_archives(
        with_conflicting_columns(pages_df, "digest", "first", "text"),
        archive_dir,
        segment_bytes=301,
        chunk_bytes=7,
    )

    records_df = read_archives(spark, archive_dir)
    payloads = {
        r.page_id: r.payload
        for r in records_df.where("record_type = 'response'").collect()
    }
    assert all(payloads[i] == (htmls[i] or "").encode() for i in (0, 1, 2, 3, 4, 6, 8))
    index_rows = index_payloads(records_df).collect()
    assert len(index_rows) == 10 and {row.problem for row in index_rows} == {None}
    rows_by_page_id = {row.page_id: row for row in index_rows}
    assert {
        i: row.refers_to
        for i, row in rows_by_page_id.items()
        if row.record_type == "revisit"
    } == {5: 4, 7: 6}
    for i, html in enumerate(htmls):
        data = (html or "").encode()
        assert rows_by_page_id[i][1:3] == (len(data), hashlib.sha256(data).hexdigest())
    archive_bytes = b"".join(
        gzip.decompress(f.read_bytes()) for f in (tmp_path / "warc").glob("*.gz")
    )
    assert (
        archive_bytes.startswith(b"WARC/1.1\r\n")
        and b"WARC-Type: continuation" in archive_bytes
    )
    assert read_with_stdlib(archive_bytes) == payloads


def test_segments_are_reassembled_across_files_and_validated(spark, tmp_path):
    block = (
        CHUNKED_HTTP_HEADER
        + b"5;note=x\r\nhello\r\n6\r\n world\r\n0\r\nTrailer: y\r\n\r\n"
    )
    good, gap, tail = (
        make_segmented_records(record_id, block)
        for record_id in ("good", "gap", "tail")
    )
    malformed = record(
        CHUNKED_HTTP_HEADER + b"9\r\nhello\r\n0\r\n\r\n",
        Type="response",
        Record_ID="broken",
    )
    orphan = record(
        b"", Type="revisit", Record_ID="lost", Refers_To="nowhere", Page_ID=7
    )
    uncompressed = [
        good[2],
        gap[0],
        gap[2],
        *tail[:2],
        *make_segmented_records("short", block, 9),
        malformed,
        orphan,
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(uncompressed) + good[0][:30])
    (tmp_path / "b.warc.gz").write_bytes(
        b"".join(map(gzip.compress, [good[1], good[0], good[1]]))
    )
    records_df = read_archives(spark, str(tmp_path))
    assert {
        i: (row.payload, row.problem)
        for i, row in collect_by_id(records_df, "record_id").items()
    } == {
        "good": (b"hello world", None),
        "gap": (None, "missing_segment"),
        "tail": (None, "missing_segment"),
        "short": (None, "wrong_total_length"),
        "broken": (None, "bad_chunking"),
        "lost": (None, None),
        None: (None, "truncated_file"),
    }
    assert (
        collect_by_id(index_payloads(records_df), "page_id")[7].problem
        == "missing_response"
    )


def test_segments_of_pages_differing_only_by_url_do_not_collide(spark, tmp_path):
    html = generate_text(2, 500)
    pages = [(None, "a"), (None, "b"), (4, "c"), (4, "d"), (5, "e"), (5, "f")]
    rows = [(*page, html) for page in pages] + [(None, "a", html)] * 300
    write_archives(
        spark.createDataFrame(rows, PAGE_SCHEMA),
        str(tmp_path / "warc"),
        segment_bytes=301,
    )
    index_rows = (
        index_payloads(read_archives(spark, str(tmp_path / "warc")))
        .orderBy("url")
        .collect()
    )
    assert [(row.page_id, row.url) for row in index_rows] == pages
    assert [row.refers_to for row in index_rows] == [None, None, None, None, 4, 4]
    assert {(row.payload_bytes, row.problem) for row in index_rows} == {
        (len(html.encode()), None)
    }


def test_large_payloads_are_read_in_small_batches():
    payloads = [bytes([i]) * (SLICE_BYTES // 2) for i in range(7)]
    content = b"".join(
        record(b"HTTP/1.1 200 OK\r\n\r\n" + p, Type="response") for p in payloads
    )
    batches = list(
        _scan(iter([pa.record_batch({"content": [content]})]), segmented=False)
    )
    assert [batch.num_rows for batch in batches] == [2, 2, 2, 1]
    assert pa.Table.from_batches(batches)["payload"].to_pylist() == payloads


def test_empty_table_round_trips(spark, tmp_path):
    write_archives(spark.createDataFrame([], PAGE_SCHEMA), str(tmp_path / "warc"))
    assert index_payloads(read_archives(spark, str(tmp_path / "warc"))).collect() == []


def test_archived_pages_matches_reference_sql(spark, sample_dir):
    result_df = queries.archived_pages(spark, sample_dir)
    assert_matches_sql(result_df, queries_sql.PAGES_BY_PAYLOAD, sample_dir, "pages")
