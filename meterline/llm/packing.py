"""Pack documents into training sequences using dominance reduction followed by best fit.

The whole corpus is solved as a single bin-packing problem. Spark builds a histogram of piece
lengths with at most ``capacity`` entries, and ``bin_packing`` converts it into bin patterns. Spark
then assigns the pieces of each length, by rank, to the pattern positions for that length.
"""

from collections import Counter
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
    xxhash64,
)

from meterline.errors import InputError
from meterline.llm import bin_packing
from meterline.llm.mixing import find_golden_stride
from meterline.llm.pieces import tokenize_into_pieces
from meterline.llm.running_totals import OrderedGroups
from meterline.operators.combining import broadcast_if_small
from meterline.sources.frames import create_small_df
from meterline.sources.workspace import materialize

SEQUENCE_TOKENS = 2048

_PLACEMENT_SCHEMA = (
    "length long, first_rank long, end_rank long, bins long, first_bin long, base long"
)


def _iter_placements(
    patterns: Sequence[bin_packing.BinPattern],
) -> Iterator[tuple[int, ...]]:
    """Yield the rank range, target bins and base offset for each length in each pattern."""
    assigned: Counter[int] = Counter()
    first_bin = 0
    for contents, bins in patterns:
        offset = 0
        for length, count in contents:
            yield length, assigned[length], assigned[
                length
            ] + count * bins, bins, first_bin, offset
            assigned[length] += count * bins
            offset += count * length
        first_bin += bins


def _count_by_length(items: DataFrame, capacity: int) -> dict[int, int]:
    valid_length = when(col("length").between(1, capacity), col("length"))
    counts = dict(items.groupBy(valid_length).count().collect())
    if None in counts:
        raise InputError(f"{counts[None]} pieces have no length from 1 to {capacity}")
    return counts


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    key: Sequence[str] = ("doc_id", "piece"),
) -> DataFrame:
    """Bin-pack rows by ``length``, adding a ``sequence_id`` and an ``offset`` in that sequence.

    Sequences are filled contiguously from offset 0. They are numbered from 0 using a golden-ratio
    stride over the bins, so any contiguous range has a similar mix of long and short pieces. Pieces
    of equal length are ordered by a hash of ``key``, making the result independent of file layout.
    Duplicate rows and rows with null keys are each placed separately. Empty input returns no rows.
    Raises ``InputError`` if a length is null or outside 1 to ``capacity``.

    Other columns pass through two shuffles, so keep them narrow. Existing ``sequence_id`` and
    ``offset`` columns are replaced.
    """
    items = materialize(
        pieces.drop("sequence_id", "offset").select(
            struct("*").alias("item"),
            col("length").cast("long").alias("length"),
            xxhash64(*key).alias("draw"),
            monotonically_increasing_id().alias("row"),
        )
    ).rows
    patterns = bin_packing.solve_bin_packing(
        _count_by_length(items, capacity), capacity
    )
    placements = list(_iter_placements(patterns))
    num_bins = max(1, sum(bins for _, bins in patterns))
    lookup = broadcast_if_small(
        create_small_df(pieces.sparkSession, placements, _PLACEMENT_SCHEMA),
        len(placements),
    )
    ranked = OrderedGroups.of(items, ["length"], ["draw", "row"]).with_rank("rank").rows
    # Assign consecutive ranks to different sequences to keep copies of a document apart.
    bin_number = expr("first_bin + (rank - first_rank) % bins").cast("decimal(19, 0)")
    sequence_id = (bin_number * find_golden_stride(num_bins) % num_bins).cast("long")
    offset = expr("base + (rank - first_rank) DIV bins * length")
    return (
        ranked.join(lookup, "length")
        .where("rank >= first_rank AND rank < end_rank")
        .select("item.*", sequence_id.alias("sequence_id"), offset.alias("offset"))
    )


def build_packed_sequences(
    docs: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Build one row per training sequence, with its ``sequence_id``, ``ids`` and ``pieces``.

    ``ids`` are unpadded little-endian unsigned 32-bit integers. Nulls, empty texts and duplicate
    rows are handled as in ``tokenize_into_pieces``.
    """
    tokenized = tokenize_into_pieces(docs, capacity, eos_id, tokenizer_path)
    pieces = materialize(
        tokenized.withColumn("row", monotonically_increasing_id())
    ).rows
    packed = pack_pieces(pieces.drop("ids"), capacity).join(
        pieces.select("row", "ids"), "row"
    )
    piece = struct("offset", "length", "doc_id", "piece", "start")
    return packed.groupBy("sequence_id").agg(
        expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
        sort_array(collect_list(piece)).alias("pieces"),
    )
