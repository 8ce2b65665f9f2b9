"""Reports that apply each operator to a full dataset table, exposed as functions of `(spark, data_dir)`.

Where a report can be expressed in plain SQL, the adjacent `NAME_SQL` constant holds the equivalent DuckDB query.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    explode,
    floor,
    length,
    lit,
    sequence,
    sha2,
    size,
    struct,
    transform,
    when,
)

from tallyweave.llm.archive import read_archive, write_archive
from tallyweave.llm.columns import in_fold
from tallyweave.llm.exact_dedup import find_duplicate_groups
from tallyweave.llm.mixing import cyclic_weights, build_mix_plan
from tallyweave.llm.near_dedup import find_near_duplicate_groups
from tallyweave.llm.packing import pack_documents
from tallyweave.llm.parity_sketch import Similarity
from tallyweave.llm.ppm import ppm_scores
from tallyweave.llm.search import top_inner_products
from tallyweave.llm.substring_dedup import remove_duplicate_substrings
from tallyweave.llm.token_cache import TokenCountCache
from tallyweave.llm.tokenizing import TokenizerFile
from tallyweave.llm.toxicity import THRESHOLD, ToxicityModel
from tallyweave.llm.unigram import unigram_scores
from tallyweave.llm.warc import field, extract_header, build_page_records
from tallyweave.sources.dataset import ensure_min_parallelism
from tallyweave.storage import paths, scratch

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>",
}

SOURCE_WEIGHTS = (1, 2, 3)
PACKING_TOKENIZER, END_ID = "byte_bpe_50k.json", 2
COUNTING_TOKENIZER = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
VECTOR_SCALE = 1024
QUERY_STRIDE = 100
NEIGHBOURS = 10
CLOSE_COPIES = Similarity(shingle_words=3, threshold=Fraction(9, 10))


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one of the tables in `SCHEMAS`, with enough partitions to use all cores."""
    return ensure_min_parallelism(
        spark.read.schema(SCHEMAS[table]).parquet(
            paths.join(data_dir, f"{table}.parquet")
        )
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labelled documents, excluding the one-third holdout set."""
    labels = load(spark, data_dir, "labels").filter(~_is_toxicity_holdout())
    return ToxicityModel.fit(load(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity `score`, its `predicted` class, and whether its label was `held_out`."""
    score = train_toxicity_model(spark, data_dir).score(col("text")).alias("score")
    scored = load(spark, data_dir, "documents").select(
        "doc_id", _is_toxicity_holdout().alias("held_out"), score
    )
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def build_packed_pieces(docs: DataFrame) -> DataFrame:
    """Pack `docs` into 1,024-token sequences and return each piece's position, token `ids` and their CRC-32."""
    pieces = pack_documents(docs, TokenizerFile.load(PACKING_TOKENIZER), END_ID)
    return pieces.select(
        "doc_id",
        "piece",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "sequence_id",
        "offset",
        "ids",
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the training sequences, without the token ids."""
    return build_packed_pieces(load(spark, data_dir, "documents")).drop("ids")


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest FROM pages
), firsts AS (
    SELECT *,
        nullif(min(page_id) FILTER (payload_bytes >= 100) OVER (PARTITION BY payload_digest), page_id) AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM firsts
"""


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page as a WARC record, then read the archive back and return each record's metadata."""
    archive_path = scratch.new_scratch_path(spark, "archive")
    write_archive(build_page_records(load(spark, data_dir, "pages")), archive_path)
    header = col("header")
    return (
        read_archive(spark, archive_path)
        .withColumn("header", extract_header(col("record")))
        .select(
            field(header, "Page-ID").cast("long").alias("page_id"),
            length("payload").cast("long").alias("payload_bytes"),
            sha2("payload", 256).alias("payload_digest"),
            field(header, "WARC-Type").alias("record_type"),
            field(header, "Refers-To-Page-ID").cast("long").alias("refers_to"),
        )
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under byte-level PPM and a word unigram baseline, holding out 1/7."""
    docs = load(spark, data_dir, "documents")
    held_out = in_fold(7, 2)
    baseline_scores = unigram_scores(docs, ~held_out)
    model_scores = ppm_scores(docs, ~held_out).select(
        struct("doc_id", "row_tag").alias("document"), "score"
    )
    return (
        baseline_scores.join(
            model_scores, struct("doc_id", "row_tag") == col("document")
        )
        .withColumn("copy", explode(sequence(lit(1), "copies")))
        .select(
            "doc_id",
            held_out.alias("held_out"),
            "n_tokens",
            "n_known",
            "train_tokens",
            "base_score",
            "score",
        )
    )


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS v FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, d.vec_id, list_inner_product(q.v, d.v)::BIGINT AS score
    FROM vectors q JOIN vectors d ON q.vec_id % 100 = 0 AND q.vec_id <> d.vec_id
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM scores QUALIFY rank <= 10
"""


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 inner product matches for every 100th embedding, quantized to 1/1024 for exact scores."""

    def quantize(component: Column) -> Column:
        return when(
            F.abs(component) < math.inf, floor(VECTOR_SCALE * component.cast("double"))
        )

    vectors = load(spark, data_dir, "embeddings").withColumn(
        "embedding", transform("embedding", quantize)
    )
    return top_inner_products(
        vectors.filter(col("vec_id") % QUERY_STRIDE == 0), vectors, NEIGHBOURS
    )


CLOSE_COPY_GROUPS_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS w FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(w[i:i + 2], ' ') FOR i IN range(1, greatest(len(w) - 1, 2))]) AS shingle
    FROM words WHERE len(w) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM words LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), meetings AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT one, other FROM meetings JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 90 * (a.n + b.n - shared)
), reached AS (
    SELECT doc_id, doc_id AS other FROM words
    UNION SELECT doc_id, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, count(*) AS group_size
FROM reached JOIN sizes USING (doc_id) GROUP BY ALL
"""


def close_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using a Jaccard threshold of 0.9 on three-word shingles."""
    return find_near_duplicate_groups(load(spark, data_dir, "documents"), CLOSE_COPIES)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 400-byte substrings and return each document's removal stats and remaining text digest."""
    return remove_duplicate_substrings(load(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, cache_folder: str | None = None
) -> DataFrame:
    """Count tokens per document and flag counts over 4,096. Without a `cache_folder`, the cache starts empty."""
    cache = TokenCountCache(
        spark, cache_folder or scratch.new_scratch_path(spark, "token-counts")
    )
    counts = cache.count(
        load(spark, data_dir, "documents"), TokenizerFile.load(COUNTING_TOKENIZER)
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


EXACT_COPY_GROUPS_SQL = r"""
WITH hashed AS (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
    row_number() OVER (same ORDER BY doc_id) = 1 AS kept, text_sha256
FROM hashed WINDOW same AS (PARTITION BY text_sha256)
"""


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact duplicate group after whitespace normalization, and which row is kept."""
    return find_duplicate_groups(load(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in a corpus-sized mix, with cyclic source weights 1, 2, 3, 1, ..."""
    return build_mix_plan(
        load(spark, data_dir, "documents"), cyclic_weights(SOURCE_WEIGHTS)
    )


REPORTS = {
    report.__name__: report
    for report in (
        toxicity_scores,
        packed_documents,
        archived_pages,
        language_model_scores,
        nearest_embeddings,
        close_copy_groups,
        repeated_passages,
        token_counts,
        exact_copy_groups,
        source_mix,
    )
}


def _is_toxicity_holdout() -> Column:
    return in_fold(3, 1)
