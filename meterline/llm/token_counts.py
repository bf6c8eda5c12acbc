"""Byte-pair encoding (BPE) token counts, computed without generating token ids."""

import heapq
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length
from tokenizers.pre_tokenizers import ByteLevel

from meterline.llm.chunks import (
    ChunkCache,
    read_byte_level_tokenizer,
    with_chunk_results,
)
from meterline.llm.text import text_or_empty


class BpeTokenCounter:
    """Token counter for a byte-level BPE tokenizer, built from its JSON definition."""

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        self._ranks = {
            tuple(pair.split(" ") if isinstance(pair, str) else pair): rank
            for rank, pair in enumerate(config["model"]["merges"])
        }
        added_tokens = sorted(
            (token["content"] for token in config["added_tokens"]), key=len
        )
        self._added = re.compile(
            "|".join(map(re.escape, reversed(added_tokens))) or "(?!)"
        )
        self._split = ByteLevel(add_prefix_space=False).pre_tokenize_str

    def merges(self, word: str) -> int:
        """Count the BPE merges in ``word``, applied by lowest rank and then from left to right.

        Symbols form a doubly linked list with a None sentinel at both ends, and candidate pairs
        are kept in a heap. An entry is skipped as stale if the rank at its position has changed.
        """
        get_rank = self._ranks.get
        symbols: list[str | None] = [*word, None]
        prev_links = list(range(-1, len(word)))
        next_links = list(range(1, len(word) + 1))
        pair_ranks = enumerate(map(get_rank, zip(word, word[1:])))
        heap = [(rank, idx) for idx, rank in pair_ranks if rank is not None]
        heapq.heapify(heap)
        num_merges = 0
        while heap:
            rank, left = heapq.heappop(heap)
            right = next_links[left]
            if get_rank((symbols[left], symbols[right])) != rank:
                continue
            merged = symbols[left] = symbols[left] + symbols[right]
            symbols[right] = None
            prev_idx = prev_links[left]
            next_idx = next_links[right]
            next_links[left], prev_links[next_idx] = next_idx, left
            num_merges += 1
            if (rank := get_rank((symbols[prev_idx], merged))) is not None:
                heapq.heappush(heap, (rank, prev_idx))
            if (rank := get_rank((merged, symbols[next_idx]))) is not None:
                heapq.heappush(heap, (rank, left))
        return num_merges

    def count(self, text: str) -> int:
        """Count the tokens in ``text`` as bytes minus merges. Each added token counts as one."""
        parts = self._added.split(text)
        num_tokens = len(parts) - 1
        for part in parts:
            for word, _ in self._split(part):
                num_tokens += len(word) - self.merges(word) if len(word) > 1 else 1
        return num_tokens

    def count_each(self, texts: pa.Array) -> pa.Array:
        """Return the token count of each text in ``texts``."""
        return pa.array(
            map(self.count, texts.to_numpy(zero_copy_only=False)), pa.int64()
        )


def count_tokens(docs_df: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes`` in UTF-8 and ``n_tokens``, without a shuffle.

    The count equals the length of the tokenizer's own encoding with no special tokens added. Null
    and empty texts count as zero, and texts and words are never truncated. Duplicate rows and null
    ids are preserved. Columns other than ``doc_id`` and ``text`` are ignored, and empty input
    returns no rows. The tokenizer file is only required on the driver.
    """
    tokenizer_bc = docs_df.sparkSession.sparkContext.broadcast(
        read_byte_level_tokenizer(tokenizer_path)
    )

    def create_cache() -> ChunkCache:
        return ChunkCache(BpeTokenCounter(tokenizer_bc.value).count_each, pa.int64())

    def add_token_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, chunk_counts, offsets in with_chunk_results(batches, create_cache):
            totals = np.concatenate([[0], np.cumsum(chunk_counts.to_numpy())])[offsets]
            yield batch.drop_columns("text").append_column(
                "n_tokens", pa.array(np.diff(totals))
            )

    texts_df = docs_df.select("doc_id", text_or_empty("text").alias("text"))
    texts_df = texts_df.withColumn("n_bytes", octet_length("text").cast("long"))
    return texts_df.mapInArrow(
        add_token_counts, texts_df.drop("text").schema.add("n_tokens", "long")
    )
