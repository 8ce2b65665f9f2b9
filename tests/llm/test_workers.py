"""Tests that Python workers use little memory beyond the current batch of text."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from tallyweave.llm.arrays import SLICE_BYTES
from tallyweave.llm.packing import pack_documents
from tallyweave.llm.tokenizing import ID_TYPE, TokenizerFile
from tallyweave.session import temporary_settings
from tests.llm.corpora import random_text


def test_tokenizer_memory_usage_is_low_for_small_input():
    tokenizer_file = TokenizerFile.load("byte_bpe_50k.json")
    texts = pa.array([random_text(1, 300)])
    tracemalloc.start()
    try:
        encode = tokenizer_file.encoder()
        encode(texts)
        allocated_bytes, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert allocated_bytes < 4 << 20


@pytest.mark.parametrize(
    "of_session, most", [("64MB", SLICE_BYTES), ("100000", 100_000)]
)
def test_arrow_batch_size_is_bounded(spark, monkeypatch, of_session, most):
    def encode_batch_size(texts):
        return np.full(len(texts), texts.get_total_buffer_size(), ID_TYPE), np.arange(
            len(texts) + 1
        )

    monkeypatch.setattr(TokenizerFile, "task_encoder", lambda *_: encode_batch_size)
    docs = spark.range(0, 2000, 1, 1).selectExpr(
        "id AS doc_id", "repeat('word ', 1000) AS text"
    )
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": of_session}
    ):
        packed_rows = pack_documents(
            docs, TokenizerFile("tokenizers", b""), end_id=2
        ).collect()
    assert len(packed_rows) == 2000
    assert max(np.frombuffer(row.ids, ID_TYPE)[0] for row in packed_rows) < 2 * most
