"""Test that WARC records round-trip byte for byte through archives and files, and that corruption is detected."""

import gzip
import hashlib
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from tallyweave.llm import archive, warc
from tests.helpers import assert_rows_equal, get_executed_plan

PAGE_SCHEMA = "page_id bigint, url string, html string"
LONG = "é" * 50
TRICKY = "<p>\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" * 30_000

# All pages, URLs and records in this module are synthetic.
PAGES = [
    (3, "http://a.example/", LONG),
    (1, "http://b.example/\r\nWARC-Type: forged", LONG),
    (1, "http://b.example/again", LONG),
    (None, None, LONG),
    (4, "http://c.example/", "x" * 99),
    (5, "http://d.example/", "x" * 99),
    (6, "http://e.example/", None),
    (7, "", ""),
    (8, "http://f.example/", TRICKY),
    *((page_id, "http://hot.example/", "h" * 100) for page_id in range(100, 140)),
]


def record(headers: str, block: bytes) -> bytes:
    return (
        f"WARC/1.0\r\n{headers}\r\ncontent-length:  {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


BYTES = bytes(range(256)) + b"\xf0\r\n\r\n"
HTTP = "WARC-Type: response\r\nContent-Type: application/http"
THIRD_PARTY_RECORDS = {
    record("warc-type: resource\r\nX-Odd:\tkept  as is ", BYTES): BYTES,
    record(
        f"{HTTP}\r\nWARC-Payload-Digest: sha1:AAAA",
        b"HTTP/1.0 200 OK\r\nX: \xe9\r\n\r\n" + BYTES,
    ): BYTES,
    record(HTTP, b"HTTP/1.0 204 no blank line"): b"",
    record("WARC-Type: warcinfo", b""): b"",
    record(
        "WARC-Type: revisit\r\nWARC-Payload-Digest: sha1:AAAA", b"HTTP/1.0 304\r\n\r\n"
    ): None,
}


def make_records_df(spark, records):
    return spark.createDataFrame(pa.table({"record": pa.array(records, pa.binary())}))


def test_pages_round_trip_with_deduplicated_payloads(spark, tmp_path, either_plan):
    pages_df = spark.createDataFrame(PAGES, PAGE_SCHEMA).withColumns(
        {"digest": lit(0), "payload": lit(0)}
    )
    records_df = warc.build_page_records(pages_df)
    archive_dir = str(tmp_path / "it's archived")
    archive.write_archive(records_df, archive_dir)
    restored_df = archive.read_archive(spark, archive_dir)
    assert_rows_equal(restored_df.select("record"), records_df.collect())
    assert archive.read_payloads(spark, archive_dir).count() == 5

    header = warc.extract_header(col("record"))
    fields = [
        warc.field(header, name)
        for name in ("Page-ID", "WARC-Type", "Refers-To-Page-ID")
    ]
    refers_to = {3: "1", None: "1"} | dict.fromkeys(range(101, 140), "100")
    expected = [
        (
            page_id and str(page_id),
            "revisit" if page_id in refers_to else "response",
            refers_to.get(page_id),
            (html or "").encode(),
        )
        for page_id, _, html in PAGES
    ]
    assert_rows_equal(restored_df.select(*fields, "payload"), expected)


def test_warc_files_contain_valid_records(spark, tmp_path):
    records_df = warc.build_page_records(
        spark.createDataFrame(PAGES, PAGE_SCHEMA)
    ).union(make_records_df(spark, list(THIRD_PARTY_RECORDS)))
    warc.write_warc_files(records_df, str(tmp_path / "files"))
    expected = records_df.collect()
    assert_rows_equal(warc.read_warc_files(spark, str(tmp_path / "files")), expected)
    warc_bytes = b"".join(
        gzip.decompress(part.read_bytes())
        for part in (tmp_path / "files").glob("part-*")
    )
    assert len(warc_bytes) == sum(len(row.record) for row in expected)
    referenced_ids = set(re.findall(rb"WARC-Refers-To: (\S+)", warc_bytes))
    assert len(referenced_ids) == 2 and referenced_ids < set(
        re.findall(rb"WARC-Record-ID: (\S+)", warc_bytes)
    )


def test_third_party_records_round_trip_and_payloads_are_not_shuffled(
    spark, tmp_path, as_if_large
):
    archive.write_archive(
        make_records_df(spark, [*THIRD_PARTY_RECORDS, None]), str(tmp_path / "archive")
    )
    assert_rows_equal(
        archive.read_archive(spark, str(tmp_path / "archive")),
        THIRD_PARTY_RECORDS.items(),
    )
    payloads_df = archive.read_payloads(spark, str(tmp_path / "archive"))
    assert payloads_df.count() == 2 and "Exchange" not in get_executed_plan(
        payloads_df.groupBy("digest").count()
    )


def test_rejects_digest_mismatches_and_malformed_records(spark, tmp_path):
    bad_digest_record = record(
        f"WARC-Payload-Digest: sha256:{hashlib.sha256(b'one').hexdigest()}", b"other"
    )
    with pytest.raises(Exception, match="declared digest"):
        archive.write_archive(
            make_records_df(spark, [bad_digest_record]), str(tmp_path / "lying")
        )
    with pytest.raises(Exception, match="not a WARC record"):
        archive.write_archive(
            make_records_df(spark, [b"<html>"]), str(tmp_path / "junk")
        )
    (tmp_path / "cut.warc").write_bytes(bad_digest_record[:-6])
    with pytest.raises(Exception, match="does not end"):
        warc.read_warc_files(spark, str(tmp_path / "cut.warc")).collect()


def test_read_fails_on_corrupt_payload(spark, tmp_path):
    archive.write_archive(
        make_records_df(spark, [record("WARC-Type: resource", b"sound")]),
        str(tmp_path / "archive"),
    )
    (part,) = (
        path
        for path in (tmp_path / "archive/payloads").glob("part-*")
        if pq.read_metadata(path).num_rows
    )
    pq.write_table(pq.read_table(part).set_column(1, "payload", [[b"rotten"]]), part)
    part.with_name(f".{part.name}.crc").unlink()
    with pytest.raises(Exception, match="damaged or missing"):
        archive.read_archive(spark, str(tmp_path / "archive")).count()


def test_empty_table(spark, tmp_path):
    archive.write_archive(
        warc.build_page_records(spark.createDataFrame([], PAGE_SCHEMA)),
        str(tmp_path / "archive"),
    )
    assert archive.read_archive(spark, str(tmp_path / "archive")).count() == 0
