"""Write pages to WARC archives (ISO 28500) and read records from arbitrary WARC archives.

Spark expressions serialize the records and parse their headers. Python only streams records between rows
and files, so an archive can be far larger than a task's memory.
"""

import io
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import chain

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.corpus import utf8_bytes
from quayside.operators.joins import salted_lookup_join
from quayside.session import register_pickle_by_value
from quayside.sources.filesystem import Location, to_arrow_uri
from quayside.sources.scratch import materialize, release_materialized

register_pickle_by_value(__name__)

PAGE_ID_FIELD = "page-id"

# The standard WARC-Profile for a revisit record whose payload is identical to an earlier capture.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

# The base-32 alphabet used by Spark's conv(), and the standard Base32 alphabet from RFC 4648.
_BASE32HEX_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

_CONTENT_LENGTH_PATTERN = re.compile(rb"\ncontent-length:\s*(\d+)", re.IGNORECASE)
_HTTP_CONTENT_TYPE_PATTERN = re.compile(
    rb"\ncontent-type:\s*application/http", re.IGNORECASE
)
_HEADER_END_PATTERN = re.compile(rb"\n\r?\n|\Z")
_RAW_RECORD_SCHEMA = pa.schema(
    {
        "archive": "string",
        "headers": "string",
        "http_headers": "string",
        "payload": "binary",
    }
)
_BATCH_BYTES = 1 << 22
_GZIP_WBITS = 31


def payload_digest(payload: Column) -> Column:
    """Return the payload's SHA-1 digest in uppercase Base32, as used in WARC headers."""
    hex_chunks = F.regexp_extract_all(F.sha1(payload), F.lit(".{10}"), 0)
    digits = F.array_join(
        F.transform(hex_chunks, lambda chunk: F.lpad(F.conv(chunk, 16, 32), 8, "0")), ""
    )
    return F.translate(digits, _BASE32HEX_DIGITS, _BASE32_DIGITS)


def _header_regex_args(headers: Column, name: str) -> tuple[Column, Column]:
    """Return the input and regex for extracting a field. Matching a newline is much faster than a line anchor."""
    return F.concat(F.lit("\n"), headers), F.lit(
        rf"\n(?i){re.escape(name)}:[ \t]*(?:\r?\n[ \t]+)?<?+([^\s>]+)"
    )


def header_values(headers: Column, name: str) -> Column:
    """Return all non-empty values of a header field, stripping the angle brackets around identifiers."""
    return F.regexp_extract_all(*_header_regex_args(headers, name))


def header_value(headers: Column, name: str) -> Column:
    """Return the first non-empty value of a header field, or null."""
    return F.nullif(
        F.call_function("regexp_extract", *_header_regex_args(headers, name)), F.lit("")
    )


def _record_id(capture_column: str, record_type: str) -> Column:
    """Build a deterministic, name-based UUID so that a retried task writes the same record IDs."""
    digest = F.md5(F.concat(capture_column, F.lit(record_type)))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _format_header_block(
    first_line: str | Column, fields: Mapping[str, Column | str]
) -> Column:
    """Format a header block, including its terminating blank line. Null fields are omitted."""
    lines = (
        F.concat(F.lit(f"{name}: "), F.lit(value).cast("string"))
        for name, value in fields.items()
    )
    return F.concat_ws("\r\n", F.lit(first_line), *lines, F.lit("\r\n")).cast("binary")


def _format_capture_records(captured_at: str) -> Column:
    """Serialize a page's request, response (or revisit) and metadata records."""
    is_revisit = F.col("original").isNotNull()
    response_id = _record_id("capture", "response")

    def format_record(
        record_type: Column | str,
        record_id: Column,
        fields: Mapping[str, Column | str],
        block: Column,
    ) -> Column:
        common_fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": captured_at,
        }
        fields = {
            **common_fields,
            "WARC-Target-URI": F.col("uri"),
            **fields,
            "Content-Length": F.octet_length(block),
        }
        return F.concat(
            _format_header_block("WARC/1.1", fields), block, F.lit(b"\r\n\r\n")
        )

    def format_concurrent_record(
        record_type: str, content_type: str, block: Column
    ) -> Column:
        fields = {"WARC-Concurrent-To": response_id, "Content-Type": content_type}
        return format_record(
            record_type, _record_id("capture", record_type), fields, block
        )

    host, target = (
        F.regexp_extract("uri", "://([^/?#]*)/?([^#]*)", group) for group in (1, 2)
    )
    request = _format_header_block(
        F.concat(F.lit("GET /"), target, F.lit(" HTTP/1.1")), {"Host": host}
    )
    response = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": F.octet_length("payload"),
    }
    response = F.concat(
        _format_header_block("HTTP/1.1 200 OK", response),
        F.when(is_revisit, b"").otherwise(F.col("payload")),
    )
    response_fields = {
        "WARC-Payload-Digest": F.concat(
            F.lit("sha1:"), payload_digest(F.col("payload"))
        ),
        "WARC-Profile": F.when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": _record_id("original", "response"),
        "Content-Type": "application/http; msgtype=response",
    }
    metadata = F.coalesce(
        F.concat(
            F.lit(f"{PAGE_ID_FIELD}: "), F.col("page_id").cast("string"), F.lit("\r\n")
        ),
        F.lit(""),
    )
    return F.array(
        format_concurrent_record(
            "request", "application/http; msgtype=request", request
        ),
        format_record(
            F.when(is_revisit, "revisit").otherwise("response"),
            response_id,
            response_fields,
            response,
        ),
        format_concurrent_record(
            "metadata", "application/warc-fields", metadata.cast("binary")
        ),
    )


def _write_archive(
    batches: Iterator[pa.RecordBatch], folder_uri: str, level: int
) -> Iterator[pa.RecordBatch]:
    """Write a partition's records to a temporary file, one gzip member each, and rename it once complete."""
    records = (
        record.as_py() for batch in batches for record in batch["records"].flatten()
    )
    if (first_record := next(records, None)) is None:
        return
    filesystem, folder = FileSystem.from_uri(folder_uri)
    filename = f"part-{TaskContext.get().partitionId():05}.warc.gz"
    temp_path = f"{folder}/.{uuid.uuid4().hex}.part"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_BATCH_BYTES
    ) as stream:
        bytes_written = sum(
            stream.write(zlib.compress(record, level, _GZIP_WBITS))
            for record in chain([first_record], records)
        )
    filesystem.move(temp_path, f"{folder}/{filename}")
    yield pa.record_batch({"archive": [filename], "bytes": [bytes_written]})


def write_archives(
    pages: DataFrame,
    path: str,
    revisit_from_bytes: int = 0,
    captured_at: str = "1970-01-01T00:00:00Z",
    gzip_level: int = 1,
) -> DataFrame:
    """Write each page as request, response and metadata records to archives in an empty folder.

    The payload is the UTF-8 encoded ``html``, or empty if null. Identical payloads of at least
    ``revisit_from_bytes`` are deduplicated: the page with the smallest ``page_id`` (nulls last) is written as
    the response, and the others as revisit records that refer to it and have no payload. A null or empty
    ``url`` is written as ``about:blank``, and whitespace in URLs is percent-encoded. The metadata record holds
    the page ID, if any. Duplicate rows are written again with the same record IDs. Other columns are ignored.

    Returns the name and size of each archive. A retried task overwrites its entire archive.
    """
    folder = Location(pages.sparkSession, path).make_folder()
    if folder.count("[^_.]*"):
        raise FileExistsError(f"{path} is not empty")
    uri = F.coalesce(F.nullif("url", F.lit("")), F.lit("about:blank"))
    for character in " \t\n\v\f\r<>":
        uri = F.replace(uri, F.lit(character), F.lit(f"%{ord(character):02X}"))
    captures = pages.select(
        "page_id", uri.alias("uri"), utf8_bytes("html").alias("payload")
    )
    captures = captures.withColumn("content", F.sha2("payload", 256))
    captures = captures.withColumn(
        "capture",
        F.md5(F.concat_ws(" ", F.col("page_id").cast("string"), "uri", "content")),
    )

    original_capture = F.min(F.struct(F.col("page_id").isNull(), "page_id", "capture"))[
        "capture"
    ].alias("original")
    dedup_candidates = captures.filter(F.octet_length("payload") >= revisit_from_bytes)
    duplicate_payloads = (
        dedup_candidates.groupBy("content")
        .agg(original_capture, F.count("*").alias("pages"))
        .filter(F.col("pages") > 1)
    )
    duplicate_payloads = materialize(duplicate_payloads.drop("pages"))
    captures = salted_lookup_join(
        captures, duplicate_payloads, "content", "left"
    ).withColumn("original", F.nullif("original", "capture"))

    write_partition = partial(
        _write_archive, folder_uri=to_arrow_uri(folder.qualified()), level=gzip_level
    )
    records = captures.select(_format_capture_records(captured_at).alias("records"))
    manifest = materialize(
        records.mapInArrow(write_partition, "archive string, bytes bigint")
    )
    release_materialized(duplicate_payloads)
    return manifest


def _iter_raw_records(archive: str) -> Iterator[tuple[str, str, str, bytes]]:
    """Yield the archive path, WARC headers, HTTP headers (if any) and payload of each record in an archive."""
    filesystem, path = FileSystem.from_uri(to_arrow_uri(archive))
    with io.BufferedReader(filesystem.open_input_stream(path), 1 << 16) as stream:
        for line in filter(bytes.strip, stream):
            lines = [line]
            while lines[0].startswith(b"WARC/") and (line := stream.readline()).strip():
                lines.append(line)
            headers = b"".join(lines)
            length_match = _CONTENT_LENGTH_PATTERN.search(headers)
            if not length_match or len(
                block := stream.read(int(length_match[1]))
            ) < int(length_match[1]):
                raise ValueError(
                    f"{archive} holds a record that is malformed or cut short"
                )
            body_start = (
                _HEADER_END_PATTERN.search(block).end()
                if _HTTP_CONTENT_TYPE_PATTERN.search(headers)
                else 0
            )
            yield archive, headers.decode(errors="replace"), block[:body_start].decode(
                errors="replace"
            ), block[body_start:]


def _read_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records, buffered_size = [], 0
    for record in (
        record
        for batch in batches
        for path in batch["path"].to_pylist()
        for record in _iter_raw_records(path)
    ):
        records.append(record)
        buffered_size += sum(map(len, record))
        if buffered_size >= _BATCH_BYTES:
            yield pa.record_batch(list(zip(*records)), schema=_RAW_RECORD_SCHEMA)
            records, buffered_size = [], 0
    if records:
        yield pa.record_batch(list(zip(*records)), schema=_RAW_RECORD_SCHEMA)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under a path, returning one row per record.

    Each row has the source ``archive``, the main WARC fields, the raw ``headers``, the ``http_headers`` of the
    enclosed message, and the ``payload`` as stored. A corrupt archive fails the read with an error.
    """
    files = spark.read.format("binaryFile").load(
        path, pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    raw_schema = "archive string, headers string, http_headers string, payload binary"
    headers = F.col("headers")
    return (
        files.select("path")
        .mapInArrow(_read_archives, raw_schema)
        .withColumns(
            {
                "record_type": F.lower(header_value(headers, "WARC-Type")),
                "record_id": header_value(headers, "WARC-Record-ID"),
                "concurrent_to": header_values(headers, "WARC-Concurrent-To"),
                "refers_to": header_value(headers, "WARC-Refers-To"),
                "target_uri": header_value(headers, "WARC-Target-URI"),
                "date": header_value(headers, "WARC-Date").try_cast("timestamp"),
            }
        )
    )
