import base64
import gzip
import hashlib
import re
import zlib
from collections import Counter

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from quayside.llm.captures import assemble_captures
from quayside.llm.jobs import archived_pages
from quayside.llm.warc import header_value, header_values, read_records, write_archives
from tests.llm.corpora import pages, read_sample_rows, table

# Synthetic pages, some of which embed WARC syntax in the URL or body.
EDGE_CASE_PAGES = [
    (
        1,
        "http://example.org/a b\r\nWARC-Type: revisit",
        "WARC/1.1\r\nContent-Length: 3\r\n\r\né\x00\r\n\r\n",
    ),
    (3, None, None),
    (2, "", ""),
    (None, "http://example.org/unnamed", "shared"),
    (4, "http://example.org/long", "😀" * 2_000_000),
    *[(5, "http://example.org/twice", "repeated row")] * 2,
    *(
        (page_id, f"http://example.org/{page_id}", "shared")
        for page_id in range(40, 9, -1)
    ),
]


def expected_captures(rows, revisit_from_bytes=0):
    for page_id, _, html in rows:
        payload = (html or "").encode()
        original_id = min(
            other_id
            for other_id, _, other_html in rows
            if other_id is not None and (other_html or "") == (html or "")
        )
        type_and_ref = (
            ("revisit", original_id)
            if page_id != original_id and len(payload) >= revisit_from_bytes
            else ("response", None)
        )
        yield page_id, len(payload), base64.b32encode(
            hashlib.sha1(payload).digest()
        ).decode(), *type_and_ref


def record(record_type, record_id, *headers, block=b""):
    lines = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        f"WARC-Record-ID: <{record_id}>",
        *headers,
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_sample_pages_round_trip(spark, odd_corpus):
    rows = read_sample_rows(odd_corpus, "pages", "page_id", "url", "html")
    assert Counter(archived_pages(spark, odd_corpus).collect()) == Counter(
        expected_captures(rows)
    )


def test_archives_edge_case_pages_and_deduplicates_skewed_payload(
    spark, tmp_path, no_broadcasts
):
    pages(spark, EDGE_CASE_PAGES).write.parquet(f"{tmp_path}/pages.parquet")
    result_df = archived_pages(
        spark, str(tmp_path), str(tmp_path / "out put"), revisit_from_bytes=1
    )
    assert Counter(result_df.collect()) == Counter(
        expected_captures(EDGE_CASE_PAGES, 1)
    )

    payloads = []
    for archive in (tmp_path / "out put" / "archives").iterdir():
        remaining = archive.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            headers, _, block = decompressor.decompress(remaining).partition(
                b"\r\n\r\n"
            )
            assert headers.startswith(b"WARC/1.1\r\n") and block.endswith(b"\r\n\r\n")
            assert (
                int(re.search(rb"Content-Length: (\d+)", headers)[1]) == len(block) - 4
            )
            payloads += [block[:-4].partition(b"\r\n\r\n")[2]] * (
                b"\nWARC-Type: response" in headers
            )
            remaining = decompressor.unused_data
    assert (
        set(payloads) == {(html or "").encode() for _, _, html in EDGE_CASE_PAGES}
        and payloads.count(b"shared") == 1
    )


def test_assembles_captures_across_archives_with_links_in_either_direction(
    spark, tmp_path
):
    request_record = record("request", "q1", "WARC-Concurrent-To: <r1>")
    http_response = b"HTTP/1.1 200 OK\r\n\r\nbody\r\n\r\nmore"
    (tmp_path / "one.warc").write_bytes(
        record("warcinfo", "info")
        + record(
            "response",
            "r1",
            "Content-Type: application/http; msgtype=response",
            block=http_response,
        )
        + record("request", "q2")
        + record("metadata", "m1", "WARC-Concurrent-To:\r\n  <q2>")
        + record("request", "lost", "WARC-Concurrent-To: <missing>")
        + request_record
    )
    second_archive = record(
        "revisit", "r2", "WARC-Concurrent-To: <q2>", "WARC-Refers-To: <r1>"
    ) + record("revisit", "r3")
    second_archive += (
        record("metadata", "m2", "WARC-Concurrent-To: <r1>", "WARC-Concurrent-To: <r2>")
        + request_record
    )
    (tmp_path / "two.warc.gz").write_bytes(gzip.compress(second_archive))

    actual = {
        row.capture_id: (
            row.original and row.original.payload,
            [rec.record_id for rec in row.requests + row.metadata],
        )
        for row in assemble_captures(read_records(spark, str(tmp_path))).collect()
    }
    assert actual == {
        "r1": (None, ["q1", "m2"]),
        "r2": (b"body\r\n\r\nmore", ["q2", "m1", "m2"]),
        "r3": (None, []),
        None: (None, ["lost"]),
    }


def test_header_matches_only_at_line_start(spark):
    cases = {
        "Link: <a>\r\nX-Link: b\r\nNote: link: c\r\nLINK:\r\n\t<d>\r\n": ["a", "d"],
        "Link:\r\nLink: <>\nlink:e": ["e"],
        "Other: f": [],
        None: None,
    }
    headers_df = table(spark, "headers string", zip(cases))
    headers_col = F.col("headers")
    result_df = headers_df.select(
        headers_col,
        header_values(headers_col, "Link"),
        header_value(headers_col, "Link"),
    )
    for block, values, first in result_df.collect():
        assert values == cases[block] and first == (values[0] if values else None)


def test_skewed_capture_id_is_distributed_across_partitions(
    spark, no_broadcasts, configure
):
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"}
    )
    skewed_ids = [n if n % 3 else 0 for n in range(6000)]
    rows = [
        row
        for n in skewed_ids
        for row in (("response", f"r{n}", []), ("request", f"q{n}", [f"r{n}"]))
    ]
    records_df = table(
        spark,
        "record_type string, record_id string, concurrent_to array<string>, refers_to string",
        rows,
    )
    captures = (
        assemble_captures(records_df.repartition(16))
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    actual = Counter(
        (row.capture_id, *(request.record_id for request in row.requests))
        for row in captures
    )
    assert actual == Counter((f"r{n}", f"q{n}") for n in skewed_ids)
    assert (
        max(Counter(row.task for row in captures if row.capture_id == "r0").values())
        <= 1000
    )


@pytest.mark.parametrize(
    "content", [record("resource", "r", block=b"0123456789")[:-8], b"<html>\n"]
)
def test_corrupt_archive_error_includes_file_name(spark, tmp_path, content):
    (tmp_path / "damaged.warc").write_bytes(content)
    with pytest.raises(PythonException, match="damaged.warc holds"):
        read_records(spark, str(tmp_path)).collect()
    with pytest.raises(FileExistsError):
        write_archives(pages(spark, []), str(tmp_path))


def test_empty_input_returns_no_rows(spark, tmp_path):
    pages(spark, []).write.parquet(f"{tmp_path}/pages.parquet")
    assert archived_pages(spark, str(tmp_path)).isEmpty()
