"""Text chunking and caching, so that each distinct word is tokenized once per task.

A byte-level tokenizer pre-tokenizes text with a pattern that never joins a visible character to
the whitespace after it, or a letter to punctuation. Text can therefore be split at those boundaries
into chunks, typically a space and a word, that tokenize the same in isolation as in context. Over
90% of chunks are repeats.
"""

import itertools
import json
import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from meterline.errors import InputError

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_SLICE_BYTES = 2 << 20
_REMEMBERED_BYTES = 4 << 20

# Lookup table for the second-to-last UTF-8 byte of each non-ASCII whitespace character.
_WIDE_SPACE_BYTES = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xC2])


def chunk_boundary_mask(text: bytes | pa.Buffer) -> np.ndarray:
    """Return a mask of the byte offsets in UTF-8 ``text`` that fall between two chunks."""
    data = np.frombuffer(text, np.uint8)
    is_visible = data > ord(" ")
    is_visible[1:] &= ~_WIDE_SPACE_BYTES[data[:-1]]
    is_space = (data == ord(" ")) | (data == ord("\n"))
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    is_punctuation = (data >= ord("!")) & (data <= ord("/"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (is_visible[:-1] & is_space[1:]) | (
        is_letter[:-1] & is_punctuation[1:]
    )
    return is_boundary


def read_byte_level_tokenizer(path: str | None) -> str:
    """Read the JSON of a byte-level BPE tokenizer, by default the one in ``TOKENIZER_DIR``.

    Raises ``InputError`` if its settings would tokenize chunks differently from whole texts.
    """
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise InputError(
            "Name a tokenizer file, or set TOKENIZER_DIR to the folder of tokenizers"
        )
    file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    config = json.loads(file.read_text(encoding="utf-8"))
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"]
    added_tokens = config["added_tokens"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        model.get("type") != "BPE"
        or any(model.get(name) for name in unsupported_options)
        or config["normalizer"]
        or (pre_tokenizer or {}).get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        or any(
            chunk_boundary_mask(token["content"].encode()).any()
            for token in added_tokens
        )
        or any(token["content"] != token["content"].strip() for token in added_tokens)
    ):
        raise InputError(f"{file} is not a plain byte-level BPE tokenizer")
    return json.dumps(config | {"truncation": None, "padding": None})


def value_offsets(values: pa.Array) -> np.ndarray:
    """Return the data buffer offsets of a large string or large binary array."""
    return np.frombuffer(values.buffers()[1], np.int64)[values.offset :][
        : len(values) + 1
    ]


def array_from_offsets(
    offsets: np.ndarray, data: pa.Buffer | np.ndarray, large_type: pa.DataType
) -> pa.Array:
    """Build an array by splitting ``data`` at ``offsets``; the inverse of ``value_offsets``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(large_type, len(offsets) - 1, buffers)


def slice_by_bytes(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Yield slices of ``batch`` with a few megabytes of ``column`` each, to bound task memory."""
    sizes = pc.binary_length(batch[column]).to_numpy()
    _, starts = np.unique(np.cumsum(sizes) // _SLICE_BYTES, return_index=True)
    for start, end in itertools.pairwise([*starts, len(batch)]):
        yield batch.slice(start, end - start)


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the chunks of all ``texts`` in order, and the index of each text's first chunk."""
    texts = texts.cast(pa.large_string())
    offsets = value_offsets(texts)
    is_boundary = chunk_boundary_mask(texts.buffers()[2][offsets[0] : offsets[-1]])
    is_boundary[offsets - offsets[0]] = True
    boundaries = np.flatnonzero(is_boundary) + offsets[0]
    return array_from_offsets(
        boundaries, texts.buffers()[2], texts.type
    ), np.searchsorted(boundaries, offsets)


class ChunkCache:
    """A size-bounded cache of the results of applying ``compute`` to text chunks.

    Chunks and results are stored as Arrow arrays, which use a quarter of the memory of a dict.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], result_type: pa.DataType
    ) -> None:
        self._compute = compute
        self._known = pa.array([], pa.large_string())
        self._results = pa.array([], result_type)

    def apply(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return one result per chunk, and the offsets that delimit each text's results."""
        while self._known.nbytes > _REMEMBERED_BYTES:
            # Frequent chunks tend to appear early, so evict the newer half of the cache.
            keep_count = len(self._known) // 2
            self._known, self._results = (
                self._known[:keep_count],
                self._results[:keep_count],
            )
        chunks, offsets = _split_into_chunks(texts)
        # Dictionary indices follow first appearance: cached chunks keep theirs, new ones come last.
        num_cached = len(self._known)
        encoded = pa.concat_arrays([self._known, chunks]).dictionary_encode()
        new_results = self._compute(encoded.dictionary[num_cached:])
        self._known, self._results = encoded.dictionary, pa.concat_arrays(
            [self._results, new_results]
        )
        return self._results.take(encoded.indices[num_cached:]), offsets


def with_chunk_results(
    batches: Iterator[pa.RecordBatch], cache_factory: Callable[[], ChunkCache]
) -> Iterator[tuple[pa.RecordBatch, pa.Array, np.ndarray]]:
    """Yield slices of ``batches``, each with the chunk results and offsets for its ``text``."""
    cache = None
    for batch in batches:
        cache = cache or cache_factory()
        for batch_slice in slice_by_bytes(batch, "text"):
            yield batch_slice, *cache.apply(batch_slice["text"])
            # Arrow's memory pool would otherwise retain the temporary arrays of earlier slices.
            pa.default_memory_pool().release_unused()
