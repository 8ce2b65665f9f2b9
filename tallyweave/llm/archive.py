"""A content-addressed archive of WARC records.

The archive is a directory with two Parquet tables. `payloads` holds the deduplicated payloads, keyed by
SHA-256. `heads` holds the exact bytes preceding each record's payload, plus the payload digest. Payloads
are bucketed by digest, so they are shuffled once on write and not at all when records are reconstructed.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    endswith,
    format_string,
    length,
    lit,
    lower,
    raise_error,
    regexp_substr,
    sha2,
    startswith,
    substring,
    when,
)

from tallyweave.functions.columns import assert_condition
from tallyweave.llm.columns import HEAVY_ROW
from tallyweave.llm.warc import BLOCK_END, field, extract_header, payload_offset
from tallyweave.operators.skew import HotKeys
from tallyweave.session import shuffle_partitions
from tallyweave.storage import paths

_HEADS = "heads"
_PAYLOADS = "payloads"
_MANIFEST = "manifest.json"
_HEAD_SCHEMA = "head binary, digest string, is_revisit boolean"
_MAX_MANIFEST_BYTES = 4096
_SHA256_VALUE = r"(?<=^sha-?256:)[0-9a-f]{64}$"


def write_archive(records: DataFrame, folder: str) -> None:
    """Write every `record`, including duplicates, to a new archive. Null records are skipped.

    The job fails if a value is not a WARC record, or if a payload does not match the hex SHA-256 in its
    `WARC-Payload-Digest`. Other digest formats are preserved in the header but never trusted: the content
    address is always computed from the bytes. The manifest is written last and marks the archive complete.
    """
    spark = records.sparkSession
    paths.require_not_exists(spark, folder)
    parts = _split_records(records)
    parts.select("head", "digest", "is_revisit").write.parquet(
        paths.join(folder, _HEADS), compression="zstd"
    )
    payloads = (
        parts.filter(~col("is_revisit"))
        .select("digest", "payload")
        .dropDuplicates(["digest"])
    )
    num_buckets = shuffle_partitions(spark)
    with _temporary_table(spark) as table:
        writer = payloads.write.bucketBy(num_buckets, "digest").sortBy("digest")
        writer.saveAsTable(
            table,
            format="parquet",
            path=_payload_location(spark, folder),
            compression="zstd",
        )
    paths.write_small_file(
        spark, paths.join(folder, _MANIFEST), json.dumps({"buckets": num_buckets})
    )


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read each archived `record`, byte-identical to the original, along with its full `payload`.

    A revisit record's payload is looked up by digest, and is null if it is not in the archive. Every payload
    is verified against its digest. The job fails if a payload is corrupt, or is missing for a non-revisit record.
    """
    heads = spark.read.schema(_HEAD_SCHEMA).parquet(paths.join(folder, _HEADS))
    payloads = read_payloads(spark, folder)
    hot_keys = HotKeys.detect(heads, "digest", row_weight=HEAVY_ROW)
    regular_heads, skewed_heads = hot_keys.split(heads, "digest")
    joined = regular_heads.join(payloads, "digest", "left")
    if hot_keys:
        joined = joined.union(
            hot_keys.join(
                skewed_heads, hot_keys.split(payloads, "digest")[1], "digest", "left"
            )
        )
    payload = col("payload")
    is_revisit = col("is_revisit")
    is_valid = coalesce(sha2(payload, 256) == col("digest"), is_revisit)
    validated = joined.filter(
        assert_condition(
            is_valid, format_string("payload %s is damaged or missing", "digest")
        )
    )
    record = concat(
        "head", when(is_revisit, lit(b"")).otherwise(payload), lit(BLOCK_END.encode())
    )
    return validated.select(record.alias("record"), payload)


def read_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Read each distinct `payload` and its hex `digest` from a complete archive, bucketed by digest."""
    manifest = json.loads(
        paths.read_small_file(spark, paths.join(folder, _MANIFEST), _MAX_MANIFEST_BYTES)
    )
    location = (
        _payload_location(spark, folder).replace("\\", "\\\\").replace("'", "\\'")
    )
    with _temporary_table(spark) as table:
        spark.sql(
            f"CREATE TABLE {table} (digest string, payload binary) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {int(manifest['buckets'])} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table)


def _split_records(records: DataFrame) -> DataFrame:
    """Split each record into `head`, `payload`, `digest` and `is_revisit`. Revisits go entirely into `head`."""
    record = col("record")
    header = col("header")
    is_revisit = col("is_revisit")
    head_size = col("head_size")
    is_warc = startswith(record, lit(b"WARC/")) & endswith(
        record, lit(BLOCK_END.encode())
    )
    validated = records.filter(
        record.isNotNull()
        & assert_condition(record.isNull() | is_warc, lit("not a WARC record"))
    )
    parsed = validated.select(
        record, extract_header(record).alias("header")
    ).withColumns(
        {
            "is_revisit": field(header, "WARC-Type").eqNullSafe("revisit"),
            "declared": regexp_substr(
                lower(field(header, "WARC-Payload-Digest")), lit(_SHA256_VALUE)
            ),
        }
    )
    end = length(record) - len(BLOCK_END)
    with_head_size = parsed.withColumn(
        "head_size", when(is_revisit, end).otherwise(payload_offset(record, header))
    )
    head = substring(record, 1, head_size)
    payload = substring(record, head_size + 1, end - head_size)
    parts = with_head_size.withColumns({"head": head, "payload": payload})
    with_digest = parts.withColumn(
        "digest", when(is_revisit, col("declared")).otherwise(sha2("payload", 256))
    )
    mismatch_error = raise_error(
        format_string("a payload does not have its declared digest %s", "declared")
    )
    verified_digest = when(col("digest") != col("declared"), mismatch_error).otherwise(
        col("digest")
    )
    return with_digest.select(
        "head", "payload", verified_digest.alias("digest"), is_revisit
    )


def _payload_location(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified payloads URI, as the catalog would resolve a relative path against the warehouse."""
    return paths.qualify(spark, paths.join(folder, _PAYLOADS))


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table, and drop the table on exit.

    Spark needs a catalog table for bucketing metadata. Dropping an external table leaves its files in place.
    """
    name = f"payloads_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
