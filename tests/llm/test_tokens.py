"""Test that token IDs and counts match the reference tokenizer libraries and that the cache avoids re-encoding."""

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tallyweave.llm import tokenizing
from tallyweave.llm.token_cache import TokenCountCache
from tallyweave.llm.tokenizing import TokenizerFile
from tests.helpers import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_ROWS, documents

CHARACTERS = "aZé×ßя漢🙂7.,'<|>_ \n\t\r\x0b\x1c\x00\x85\xa0\u3000\u0301\u0663"
FRAGMENTS = [*CHARACTERS, "'s", "'ll", "  ", "the", "<|endoftext|>"]


@pytest.fixture(scope="module")
def pieces():
    return TokenizerFile.load("piece_bpe_32k.model")


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_full_text_encoding(name):
    tokenizer_file = TokenizerFile.load(name)
    encode = tokenizer_file.encoder()
    reference = tokenizers.Tokenizer.from_buffer(tokenizer_file.contents)

    @settings(max_examples=400, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
            min_size=1,
            max_size=5,
        )
    )
    def assert_ids_match(texts):
        ids, offsets = encode(pa.array(texts))
        expected = [
            encoding.ids
            for encoding in reference.encode_batch(texts, add_special_tokens=False)
        ]
        assert [
            text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])
        ] == expected

    assert_ids_match()


def test_memoization_handles_slot_collisions_and_oversized_words(monkeypatch):
    monkeypatch.setattr(tokenizing, "_MEMO_SLOTS", 7)
    tokenizer_file = TokenizerFile.load("byte_bpe_50k.json")
    encode = tokenizer_file.encoder()
    reference = tokenizers.Tokenizer.from_buffer(tokenizer_file.contents)
    words = [
        " " + letter * size
        for letter in "aq\x00я"
        for size in (1, 2, 11, 22, 23, 24, 256 + 22)
    ]
    for text in [*words, *reversed(words), "".join(words), "".join(words)]:
        assert (
            encode(pa.array([text]))[0].tolist()
            == reference.encode(text, add_special_tokens=False).ids
        )


def test_rejects_unsupported_tokenizer_format():
    with pytest.raises(ValueError, match="neither"):
        TokenizerFile.load("byte_bpe_50k.tiktoken")


def test_token_counts_match_reference_on_edge_cases(
    spark, odd_docs, pieces, tmp_path, either_plan
):
    reference = sentencepiece.SentencePieceProcessor(model_proto=pieces.contents)
    texts = [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS]
    cache = TokenCountCache(spark, str(tmp_path / "cache"))
    expected = [
        (doc_id, len(text.encode()), len(reference.encode(text)), False)
        for doc_id, text in texts
    ]
    assert_rows_equal(cache.count(odd_docs, pieces), expected)
    assert cache.entries().count() == len({text for _, text in texts})


def test_cache_encodes_only_misses_and_is_keyed_by_tokenizer(spark, pieces, tmp_path):
    cache = TokenCountCache(spark, str(tmp_path / "cache"))
    cache.count(documents(spark, [(1, "the first")]), pieces)
    # Write duplicate entries with a sentinel count to verify that hits come from the cache without join fan-out.
    sentinel_df = cache.entries().withColumn("n_tokens", lit(99).cast("long"))
    sentinel_df.union(sentinel_df).write.partitionBy("tokenizer_digest").parquet(
        str(tmp_path / "forged")
    )
    cache = TokenCountCache(spark, str(tmp_path / "forged"))
    docs_df = documents(spark, [(5, "the first"), (6, "the last")])
    assert_rows_equal(
        cache.count(docs_df, pieces), [(5, 9, 99, True), (6, 8, 2, False)]
    )
    assert_rows_equal(cache.count(docs_df, pieces), [(5, 9, 99, True), (6, 8, 2, True)])
    assert_rows_equal(
        cache.count(docs_df, TokenizerFile.load("byte_bpe_50k.json")),
        [(5, 9, 2, False), (6, 8, 2, False)],
    )
    assert cache.entries().count() == 5


def test_empty_table(spark, no_docs, pieces, tmp_path):
    assert (
        TokenCountCache(spark, str(tmp_path / "cache")).count(no_docs, pieces).count()
        == 0
    )
