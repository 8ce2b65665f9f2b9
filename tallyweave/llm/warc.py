"""Build and parse WARC 1.1 records, and read and write WARC files.

A `record` is a binary value holding the exact bytes of one record, including its two trailing CRLFs.
"""

import gzip
import io
import re
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    format_string,
    get,
    least,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    replace,
    sha2,
    substring,
    substring_index,
    when,
)

from tallyweave.llm.arrays import SLICE_BYTES, coalesce_batches
from tallyweave.llm.columns import text_or_empty
from tallyweave.operators.skew import lookup_join
from tallyweave.storage.scratch import Snapshot

LINE_END = "\r\n"
BLOCK_END = "\r\n\r\n"

MIN_REVISIT_BYTES = 100
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

# Standard profile URI for revisit records deduplicated by payload digest.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_GZIP_MAGIC = b"\x1f\x8b"
_CONTENT_LENGTH = re.compile(
    rb"\r\nContent-Length:[ \t]*([0-9]+)[ \t]*\r\n", re.IGNORECASE
)


def build_page_records(
    pages: DataFrame,
    date: str = UNKNOWN_DATE,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Build one WARC `record` per (`page_id`, `url`, `html`) row, with the UTF-8 HTML as its payload.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest id becomes a
    response record, and the others become revisit records that refer to it. Smaller payloads and rows
    that share the smallest id are always responses. Null HTML is treated as empty, a null URL becomes
    `about:blank`, line breaks in URLs are percent-encoded, and null ids sort last. Page ids are stored
    in the `Page-ID` and `Refers-To-Page-ID` header fields.
    """
    payload = text_or_empty("html").cast("binary")
    hashed = pages.select(
        "page_id", "url", payload.alias("payload"), sha2(payload, 256).alias("digest")
    )
    by_digest = hashed.filter(length("payload") >= min_revisit_bytes).groupBy("digest")
    duplicates = Snapshot(
        by_digest.agg(
            F.min("page_id").alias("first_id"), count("*").alias("copies")
        ).filter(col("copies") > 1)
    )
    joined = lookup_join(
        hashed, duplicates.rows, "digest", "left", duplicates.count, matches="copies"
    )

    first_id = when(~col("page_id").eqNullSafe(col("first_id")), col("first_id"))
    is_revisit = first_id.isNotNull()
    url = replace(replace(col("url"), lit("\r"), lit("%0D")), lit("\n"), lit("%0A"))
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": length("payload"),
    }
    http_header = _format_header("HTTP/1.1 200 OK", http_fields)
    body = when(is_revisit, lit(b"")).otherwise(col("payload"))
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(col("page_id")),
        "WARC-Date": date,
        "WARC-Target-URI": coalesce(url, lit("about:blank")),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id(first_id)),
        "Page-ID": col("page_id"),
        "Refers-To-Page-ID": first_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": length(http_header) + length(body),
    }
    return joined.select(
        concat(
            _format_header("WARC/1.1", fields),
            http_header,
            body,
            lit(BLOCK_END.encode()),
        ).alias("record")
    )


def extract_header(record: Column) -> Column:
    """Return the WARC header of `record` as a string, without the trailing blank line."""
    return substring_index(record.cast("string"), BLOCK_END, 1)


def field(header: Column, name: str) -> Column:
    """Return the value of header field `name` (case-insensitive), or null if it is missing or empty."""
    pattern = rf"(?i)\r\n{re.escape(name)}:[ \t]*([^\r\n]*[^\r\n \t])"
    return get(regexp_extract_all(header, lit(pattern), 1), 0)


def payload_offset(record: Column, header: Column) -> Column:
    """Return the byte offset of the payload, after the WARC header and the HTTP header, if any."""
    is_http = lower(field(header, "Content-Type")).startswith("application/http")
    headers = when(
        is_http, substring_index(record.cast("string"), BLOCK_END, 2)
    ).otherwise(header)
    return least(
        octet_length(headers) + len(BLOCK_END), length(record) - len(BLOCK_END)
    )


def write_warc_files(records: DataFrame, output_dir: str) -> None:
    """Write each partition of `records` as one gzipped WARC file in `output_dir`, which must not exist yet."""
    content = substring("record", 1, length("record") - len(BLOCK_END)).cast("string")
    records.select(content).write.text(
        output_dir, compression="gzip", lineSep=BLOCK_END
    )


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped WARC files at `path`, one `record` per row. A malformed file fails the job.

    Each task loads a whole file as stored on disk (Spark limits this to 2 GB) and decompresses it
    record by record.
    """

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path, content in zip(batch["path"], batch["content"]):
                stream = io.BufferedReader(pa.BufferReader(content.as_buffer()))
                decompressed = (
                    gzip.GzipFile(fileobj=stream)
                    if stream.peek(2).startswith(_GZIP_MAGIC)
                    else stream
                )
                rows = (
                    pa.record_batch({"record": [record]})
                    for record in _iter_records(decompressed, file_path.as_py())
                )
                yield from coalesce_batches(rows, SLICE_BYTES)

    return (
        spark.read.format("binaryFile")
        .load(path)
        .select("path", "content")
        .mapInArrow(parse_files, "record binary")
    )


def _iter_records(stream: BinaryIO, file_path: str) -> Iterator[bytes]:
    block_end = BLOCK_END.encode()
    while header := stream.readline():
        while not header.endswith(block_end) and (line := stream.readline()):
            header += line
        length_match = _CONTENT_LENGTH.search(header)
        if not header.startswith(b"WARC/") or length_match is None:
            raise ValueError(
                f"{file_path} has a malformed WARC header: {header[:80]!r}"
            )
        block = stream.read(int(length_match[1]))
        if stream.read(len(block_end)) != block_end:
            raise ValueError(
                f"{file_path} has a record that does not end where its length says"
            )
        yield header + block + block_end


def _format_header(first_line: str, fields: dict[str, Column | str]) -> Column:
    """Format a header block, including the trailing blank line. Fields with null values are omitted."""
    lines = [
        concat(lit(f"{name}: "), lit(value).cast("string"))
        for name, value in fields.items()
    ]
    return concat(concat_ws(LINE_END, lit(first_line), *lines), lit(BLOCK_END)).cast(
        "binary"
    )


def _record_id(page_id: Column) -> Column:
    """Derive a version 8 UUID from the page id and payload digest.

    The id is deterministic, so it is stable across reruns and revisit records can refer to it.
    """
    hex_digest = sha2(concat_ws(" ", page_id.cast("string"), "digest"), 256)
    parts = [
        substring(hex_digest, start, size)
        for start, size in ((1, 8), (9, 4), (13, 3), (16, 3), (19, 12))
    ]
    return format_string("<urn:uuid:%s-%s-8%s-a%s-%s>", *parts)
