"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002) and exact tiled comparison.

Distinct fingerprints are partitioned into tiles by popcount. Hamming distances between two tiles
are computed by XOR and bit count, skipping pairs whose popcounts differ by more than the radius.

To scale linearly rather than quadratically with the corpus, tiles are built within buckets.
Fingerprints within the radius match on some combination of bit blocks (Manku et al., 2007), so they
always share a bucket and no edge is missed. A skewed bucket is split into more tiles.
"""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    asc_nulls_last,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    lower,
    lpad,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from meterline.llm.components import label_components, spanning_edges
from meterline.operators.combining import broadcast_if_small, top_per_group
from meterline.sources.workspace import MaterializedResult, materialize

_FINGERPRINT_BITS = 64
_STRIP_KEY = ["bucket", "ones"]


@dataclass(frozen=True)
class SimHashConfig:
    """Settings for fingerprinting and comparing texts.

    ``shingle_words``, ``seed`` and ``radius`` define the result. ``bucket_rows`` and ``tile_rows``
    are the target numbers of fingerprints per bucket and per tile, and only affect performance.
    """

    shingle_words: int = 3
    radius: int = 3
    seed: int = 42
    bucket_rows: int = 4096
    tile_rows: int = 1024

    def fingerprint(self, text: bytes) -> int:
        """Return the bitwise majority of the text's XXH64 shingle hashes, as a signed integer.

        ASCII letters are lowercased. A text shorter than a shingle is treated as one shingle, and
        a text with no words returns zero.
        """
        words = text.lower().split()
        shifted = (
            words[offset:] for offset in range(min(self.shingle_words, len(words)))
        )
        shingles = map(b" ".join, zip(*shifted))
        seeds = itertools.repeat(self.seed)
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, seeds), np.uint64)
        votes = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, _FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint32)
        )
        return int(np.packbits(votes > len(hashes) // 2).view(np.int64)[0])


def _compute_fingerprints(text: Column, config: SimHashConfig) -> Column:
    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            (config.fingerprint(text.as_py() or b"") for text in texts), pa.int64()
        )

    return simhash(text.cast("binary"))


def _block_masks(radius: int, num_buckets: int) -> list[int]:
    """Return block masks wide enough to fill ``num_buckets`` buckets.

    For any ``radius`` differing bits, at least one mask excludes them all.
    """
    matching_blocks = 1
    while (
        2 ** (_FINGERPRINT_BITS * matching_blocks // (radius + matching_blocks))
        < num_buckets
    ):
        matching_blocks += 1
    bit_to_block = np.arange(_FINGERPRINT_BITS) % (radius + matching_blocks)
    return [
        int(np.packbits(np.isin(bit_to_block, blocks)).view(np.int64)[0])
        for blocks in itertools.combinations(
            range(radius + matching_blocks), matching_blocks
        )
    ]


def _build_tile_pairs(nodes: MaterializedResult, config: SimHashConfig) -> DataFrame:
    """Return the ``left`` and ``right`` fingerprint arrays of each candidate tile pair."""
    num_buckets = max(1, math.ceil(nodes.size / config.bucket_rows))
    bucket_ids = [
        pmod(xxhash64(col("node").bitwiseAND(mask)), lit(num_buckets))
        + idx * num_buckets
        for idx, mask in enumerate(_block_masks(config.radius, num_buckets))
    ]
    bucketed_df = nodes.rows.select(
        "node",
        bit_count("node").alias("ones"),
        explode(array(bucket_ids)).alias("bucket"),
    )
    tile_counts_df = bucketed_df.groupBy(_STRIP_KEY).agg(
        ceil(count("*") / config.tile_rows).alias("parts")
    )
    skewed_keys_df = broadcast_if_small(
        *materialize(tile_counts_df.where(col("parts") > 1))
    )
    num_tiles = coalesce("parts", lit(1))
    tiles_df = materialize(
        bucketed_df.join(skewed_keys_df, _STRIP_KEY, "left")
        .groupBy(*_STRIP_KEY, pmod(xxhash64("node"), num_tiles).alias("part"))
        .agg(collect_list("node").alias("right"))
    ).rows

    popcount_gaps = explode(sequence(lit(0), lit(config.radius)))
    first_right_part = when(col("gap") == 0, col("part")).otherwise(0)
    left_tiles_df = (
        tiles_df.select(
            *_STRIP_KEY, "part", col("right").alias("left"), popcount_gaps.alias("gap")
        )
        .withColumn("ones", col("ones") + col("gap"))
        .join(skewed_keys_df, _STRIP_KEY, "left")
        .withColumn("part", explode(sequence(first_right_part, num_tiles - 1)))
    )
    return left_tiles_df.join(tiles_df.hint("merge"), [*_STRIP_KEY, "part"]).select(
        "left", "right"
    )


def find_hamming_edges(nodes: MaterializedResult, config: SimHashConfig) -> DataFrame:
    """Return enough edges to connect every pair of ``node`` fingerprints within the radius."""

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = [np.empty((2, 0), np.int64)]
            for tile_pair in zip(batch["left"], batch["right"]):
                left, right = (tile.values.to_numpy() for tile in tile_pair)
                distance = np.bitwise_count((left[:, None] ^ right).view(np.uint64))
                left_idx, right_idx = np.nonzero(
                    (distance <= config.radius) & (distance > 0)
                )
                if len(left_idx):
                    edges.append(
                        spanning_edges(np.stack([left[left_idx], right[right_idx]]))
                    )
            yield pa.record_batch(
                list(spanning_edges(np.hstack(edges))), ["left", "right"]
            )

    return _build_tile_pairs(nodes, config).mapInArrow(
        compare_tiles, "left long, right long"
    )


def _row_key(docs_df: DataFrame) -> Column:
    """Build a composite key that distinguishes rows with null or duplicate ids."""
    return struct(
        docs_df["doc_id"].alias("doc_id"), xxhash64(docs_df["text"]).alias("text_hash")
    )


def _label_duplicate_groups(docs_df: DataFrame, config: SimHashConfig) -> DataFrame:
    node = _compute_fingerprints(docs_df["text"], config).alias("node")
    fingerprints_df = materialize(
        docs_df.select("doc_id", _row_key(docs_df).alias("version"), node)
    ).rows
    nodes = materialize(fingerprints_df.select("node").distinct())
    return label_components(
        fingerprints_df, find_hamming_edges(nodes, config), "doc_id"
    )


def find_near_duplicate_groups(
    docs_df: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, hex ``fingerprint``, ``component_id`` and ``group_size``.

    Each connected component is labelled with its smallest non-null id. Texts are never truncated.
    Null texts and texts with no words have fingerprint zero and match like any other. Duplicate
    rows are preserved. Columns other than ``doc_id`` and ``text`` are ignored, and empty input
    returns no rows.
    """
    hex_fingerprint = lower(lpad(F.hex("node"), _FINGERPRINT_BITS // 4, "0")).alias(
        "fingerprint"
    )
    return _label_duplicate_groups(docs_df, config).select(
        "doc_id", hex_fingerprint, "component_id", "group_size"
    )


def drop_near_duplicates(
    docs_df: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep exactly one row per group from ``find_near_duplicate_groups``, with all its columns.

    The smallest id is kept, with nulls last and ties broken by text hash. If both are equal, an
    arbitrary row is kept.
    """
    duplicates_df = _label_duplicate_groups(docs_df, config).where(
        col("group_size") > 1
    )
    key_counts_df = materialize(duplicates_df.groupBy("root", "version").count()).rows
    order_by = [asc_nulls_last("version.doc_id"), "version.text_hash"]
    canonical_df = top_per_group(key_counts_df, ["root"], order_by, 1, "place")
    is_unique = col("count") == 1

    def join_on_row_key(keys: MaterializedResult, how: str) -> DataFrame:
        lookup_df = broadcast_if_small(*keys)
        return docs_df.join(lookup_df, _row_key(docs_df) == lookup_df["version"], how)

    drop_keys_df = key_counts_df.join(
        canonical_df.where(is_unique), "version", "left_anti"
    ).select("version")
    deduped_df = join_on_row_key(materialize(drop_keys_df), "left_anti")
    duplicate_keys = materialize(canonical_df.where(~is_unique).select("version"))
    if not duplicate_keys.size:
        return deduped_df
    return deduped_df.union(
        join_on_row_key(duplicate_keys, "left_semi").dropDuplicates(["doc_id", "text"])
    )
