"""Tokenize documents and split them into pieces that fit a training sequence."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from meterline.llm.chunks import (
    ChunkCache,
    chunk_boundary_mask,
    read_byte_level_tokenizer,
    value_offsets,
    array_from_offsets,
    with_chunk_results,
)
from meterline.llm.text import text_or_empty

TOKEN_ID_DTYPE = np.dtype("<u4")

_CHUNKS_PER_CALL = 256


class ChunkEncoder:
    """Encodes text chunks as binary arrays of ``TOKEN_ID_DTYPE`` token ids."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        byte_lengths = {
            id_: len(token) for token, id_ in self._tokenizer.get_vocab().items()
        }
        for id_, added_token in self._tokenizer.get_added_tokens_decoder().items():
            byte_lengths[id_] = len(added_token.content.encode())
        self._token_bytes = np.zeros(max(byte_lengths) + 1, np.int64)
        self._token_bytes[list(byte_lengths)] = list(byte_lengths.values())

    def _encode(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, TOKEN_ID_DTYPE)

    def encode_each(self, chunks: pa.Array) -> pa.Array:
        """Return the token ids for each chunk.

        Tokenizer call overhead exceeds the cost of encoding a word, so adjacent chunks are encoded
        together when their boundary is a valid split point. The ids are then split at the chunks'
        byte offsets.
        """
        offsets = value_offsets(chunks)
        data = chunks.buffers()[2][offsets[0] : offsets[-1]]
        bounds = offsets - offsets[0]
        is_new_call = ~chunk_boundary_mask(data)[bounds]
        is_new_call[::_CHUNKS_PER_CALL] = True
        texts = array_from_offsets(
            bounds[is_new_call], data, pa.large_string()
        ).to_pylist()
        ids = np.concatenate([np.empty(0, TOKEN_ID_DTYPE), *map(self._encode, texts)])
        token_offsets = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), bounds, side="right"
        )
        return array_from_offsets(
            token_offsets * TOKEN_ID_DTYPE.itemsize, ids, pa.large_binary()
        )


def _split_into_pieces(
    batch: pa.RecordBatch,
    encoded: pa.Array,
    bounds: np.ndarray,
    capacity: int,
    eos_id: int,
) -> pa.RecordBatch:
    doc_offsets = value_offsets(encoded)[bounds] // TOKEN_ID_DTYPE.itemsize
    ids = np.insert(
        np.frombuffer(encoded.buffers()[2], TOKEN_ID_DTYPE, doc_offsets[-1]),
        doc_offsets[1:],
        eos_id,
    )
    doc_lengths = np.diff(doc_offsets) + 1
    piece_counts = -(-doc_lengths // capacity)
    row_idx = np.repeat(np.arange(len(batch)), piece_counts)
    piece_idx = (
        np.arange(len(row_idx)) - (np.cumsum(piece_counts) - piece_counts)[row_idx]
    )
    stop = doc_lengths[row_idx] - (piece_counts[row_idx] - 1 - piece_idx) * capacity
    length = np.minimum(stop, capacity)
    offsets = np.concatenate([[0], np.cumsum(length)]) * TOKEN_ID_DTYPE.itemsize
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(row_idx),
            "piece": piece_idx.astype(np.int32),
            "start": stop - length,
            "length": length,
            "ids": array_from_offsets(offsets, ids, pa.large_binary()).cast(
                pa.binary()
            ),
        }
    )


def tokenize_into_pieces(
    docs: DataFrame, capacity: int, eos_id: int = 0, tokenizer_path: str | None = None
) -> DataFrame:
    """Tokenize each text, append ``eos_id`` and split into pieces of at most ``capacity`` tokens.

    Only documents longer than ``capacity`` are split: the first piece holds the remainder and the
    rest are full. Each output row has the ``doc_id``, a zero-based ``piece`` index, its ``start``
    in the document, its ``length`` and its ``ids`` as little-endian unsigned 32-bit integers.

    Null or empty text produces only the EOS token. Duplicate rows and rows with null ids each get
    their own pieces. Columns other than ``doc_id`` and ``text`` are ignored. Empty input returns
    no rows.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(
        read_byte_level_tokenizer(tokenizer_path)
    )

    def create_cache() -> ChunkCache:
        return ChunkCache(ChunkEncoder(tokenizer.value).encode_each, pa.large_binary())

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, encoded, bounds in with_chunk_results(batches, create_cache):
            yield _split_into_pieces(batch, encoded, bounds, capacity, eos_id)

    texts = docs.select("doc_id", text_or_empty("text").alias("text"))
    id_type = dict(texts.dtypes)["doc_id"]
    schema = f"doc_id {id_type}, piece int, start long, length long, ids binary"
    return texts.mapInArrow(tokenize, schema)
