"""Tests for token counts against the length of the reference tokenizer's encoding."""

import json
import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterline.errors import InputError
from meterline.llm import chunks, jobs
from meterline.llm.chunks import ChunkCache, read_byte_level_tokenizer
from meterline.llm.pieces import ChunkEncoder
from meterline.llm.token_counts import BpeTokenCounter, count_tokens
from tests.llm.corpus import (
    make_edge_case_rows,
    generate_prose,
    table,
    token_ids,
    to_sorted_tuples,
    with_clashing_columns,
)
from tests.support import get_physical_plan

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x85\xa0\u1680\u180e\u2003\u205f\u3000'sé1!.a",
    "'ll",
    "<|endoftext|>",
    "the",
]
texts = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=25
).map("".join)


@pytest.fixture(scope="module")
def counter():
    return BpeTokenCounter(read_byte_level_tokenizer(None))


@pytest.fixture(scope="module")
def encoder():
    return ChunkEncoder(read_byte_level_tokenizer(None))


@settings(max_examples=400, deadline=None)
@given(st.lists(texts, min_size=1, max_size=4))
def test_chunked_tokenization_matches_full_text_tokenization(counter, encoder, batch):
    text_array = pa.array(["skipped", *batch]).slice(1)
    counts, offsets = ChunkCache(counter.count_each, pa.int64()).apply(text_array)
    encoded, _ = ChunkCache(encoder.encode_each, pa.large_binary()).apply(text_array)
    for text, start, end in zip(batch, offsets, offsets[1:]):
        expected_ids = token_ids(text)
        assert (
            sum(counts[start:end].to_pylist())
            == counter.count(text)
            == len(expected_ids)
        )
        expected_bytes = b"".join(
            token_id.to_bytes(4, "little") for token_id in expected_ids
        )
        assert b"".join(encoded[start:end].to_pylist()) == expected_bytes


@pytest.mark.parametrize(
    ("word", "merges"), [("abc", 1), ("aaa", 1), ("aaaa", 3), ("aaab", 2)]
)
def test_merges_lowest_rank_first_and_leftmost_on_ties(word, merges):
    model = {"merges": ["b c", "a a", "a b", "ab c", "aa aa"]}
    assert (
        BpeTokenCounter(json.dumps({"model": model, "added_tokens": []})).merges(word)
        == merges
    )


def test_cache_eviction_and_batch_slicing_preserve_counts(counter, monkeypatch):
    monkeypatch.setattr(chunks, "_REMEMBERED_BYTES", 200)
    monkeypatch.setattr(chunks, "_SLICE_BYTES", 500)
    batch = pa.record_batch(
        {"text": [generate_prose(20 * seed, seed) for seed in range(12)]}
    )
    cache = ChunkCache(counter.count_each, pa.int64())
    slices = list(chunks.slice_by_bytes(batch, "text"))
    total_tokens = sum(
        sum(cache.apply(batch_slice["text"])[0].to_pylist()) for batch_slice in slices
    )
    assert len(slices) > 5
    assert total_tokens == sum(
        len(token_ids(text)) for text in batch["text"].to_pylist()
    )


def test_counts_bytes_and_tokens_for_edge_case_rows(spark):
    counts_df = count_tokens(with_clashing_columns(table(spark, make_edge_case_rows())))
    assert counts_df.columns == ["doc_id", "n_bytes", "n_tokens"]
    assert to_sorted_tuples(counts_df) == to_sorted_tuples(
        (doc_id, len((text or "").encode()), len(token_ids(text)))
        for doc_id, text, _ in make_edge_case_rows()
    )


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    malformed_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    assert count_tokens(malformed_df).first().n_tokens == len(token_ids("a\ufffdb"))


def test_empty_table(spark):
    assert count_tokens(table(spark, [])).isEmpty()


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(InputError, match="not a plain byte-level"):
        count_tokens(
            table(spark, []), f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
        )


def test_job_counts_every_document_without_a_shuffle(spark, small):
    counts_df = jobs.token_counts(spark, small)
    expected = [
        (
            doc.doc_id,
            len(doc.text.encode()),
            n_tokens := len(token_ids(doc.text)),
            n_tokens > 1024,
        )
        for doc in jobs.read_documents(spark, small).collect()
    ]
    assert to_sorted_tuples(counts_df) == to_sorted_tuples(expected)
    assert "Exchange" not in get_physical_plan(counts_df)
