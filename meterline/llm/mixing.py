"""Mix sources to target weights on a low-discrepancy schedule, using only built-in functions.

Each source's documents are shuffled once per epoch, and the resulting stream is split into blocks
with a fixed word count. The mix has one slot per block. Each slot maps to a golden-ratio lattice
point, the sources' cumulative proportions map that point to a source, and a source's n-th slot is
assigned its n-th block. Any contiguous range of slots therefore approximates the final proportions.

Sizes are aggregated per source first, so only the one-row-per-source table is ever processed in a
single task.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    desc,
    explode,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    size,
    struct,
    when,
    xxhash64,
)

from meterline.functions.values import ColumnOrName
from meterline.llm.running_totals import OrderedGroups
from meterline.llm.text import has_word, words
from meterline.operators.combining import broadcast_if_small, join_null_safe
from meterline.sources.workspace import MaterializedResult, materialize

_GOLDEN_SECTION = (math.sqrt(5) - 1) / 2
_STRIDE_SEARCH_RANGE = 64


def cyclic_weights(*cycle: float) -> Column:
    """Assign the weights in ``cycle`` round-robin to sources in code point order, nulls last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return get(lit([float(weight) for weight in cycle]), source_index % len(cycle))


def named_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Column:
    """Look up weights by source name, using ``default`` for unlisted sources."""
    cases = (
        when(col("source").eqNullSafe(name), float(w)) for name, w in weights.items()
    )
    return coalesce(*cases, lit(float(default)))


def find_golden_stride(num_slots: int) -> int:
    """Return a stride that is coprime with ``num_slots`` and close to its golden section.

    A coprime stride visits each lattice point once, so every source gets its exact slot count.
    Among nearby strides, the one with the smallest sum of continued-fraction terms distributes the
    points most evenly.
    """

    def sum_continued_fraction_terms(stride: int) -> int:
        total, dividend = 0, num_slots
        while stride:
            total, dividend, stride = (
                total + dividend // stride,
                stride,
                dividend % stride,
            )
        return total

    ideal = round(num_slots * _GOLDEN_SECTION)
    candidates = range(
        max(1, ideal - _STRIDE_SEARCH_RANGE), ideal + _STRIDE_SEARCH_RANGE
    )
    coprime = (stride for stride in candidates if math.gcd(stride, num_slots) == 1)
    return min(coprime, key=lambda s: (sum_continued_fraction_terms(s), abs(s - ideal)))


def _content_key(docs: DataFrame, seed: int) -> Column:
    return xxhash64(lit(seed), docs["doc_id"], docs["text"])


def _epoch_hash(key: ColumnOrName, epoch: ColumnOrName) -> Column:
    return xxhash64(key, epoch)


def _plan_sources(
    sizes: DataFrame,
    weight: Column,
    budget_ratio: float,
    max_epochs: int,
    block_words: int,
) -> DataFrame:
    """Compute each source's target, rounded word quota, block count and first lattice point.

    This is water-filling: redistributing the excess until no source exceeds its limit converges to
    a single level of words per unit weight. Sources saturate in order of limit / weight. Assuming
    that the first 0, 1, 2, ... are saturated gives candidate levels, and the highest is correct.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumn("weight", weight.cast("double"))
    valid_weight = when((col("weight") > 0) & (col("weight") < math.inf), col("weight"))
    limit = when(valid_weight.isNotNull(), col("source_size") * max_epochs).otherwise(0)

    global_window = Window.partitionBy()
    saturation_window = Window.orderBy(limit / valid_weight, "source")
    budget = F.sum("source_size").over(global_window) * float(budget_ratio)
    remaining_budget = budget - (F.sum(limit).over(saturation_window) - limit)
    remaining_weight = F.sum(valid_weight).over(
        Window.orderBy(desc(limit / valid_weight), desc("source"))
    )
    target = least(limit, F.max("level").over(global_window) * valid_weight)
    return (
        sources.withColumn("level", remaining_budget / remaining_weight)
        .select("source", "source_size", target.alias("target"))
        .withColumn("quota", F.round("target").cast("long"))
        .withColumn("blocks", expr(f"(quota + {block_words - 1}) DIV {block_words}"))
        .withColumn(
            "first_point",
            F.sum("blocks").over(Window.orderBy("source")) - col("blocks"),
        )
    )


def _schedule_blocks(plan: MaterializedResult) -> DataFrame:
    """Assign a ``block`` to each ``slot``. A source's blocks are numbered from ``first_point``."""
    active_sources = plan.rows.where(col("blocks") > 0)
    num_slots = active_sources.agg(F.sum("blocks")).first()[0] or 0
    # Bucket the lattice into about one cell per source to turn the range lookup into an equi-join.
    cell_size = num_slots // max(plan.size, 1) + 1
    cells = active_sources.selectExpr(
        "first_point",
        "blocks",
        f"explode(sequence(first_point DIV {cell_size},"
        f" (first_point + blocks - 1) DIV {cell_size})) AS cell",
    )
    point = (
        col("slot").cast("decimal(19, 0)")
        * find_golden_stride(num_slots)
        % max(num_slots, 1)
    )
    assignments = (
        plan.rows.sparkSession.range(num_slots)
        .toDF("slot")
        .withColumn("point", point.cast("long"))
        .withColumn("cell", expr(f"point DIV {cell_size}"))
        .join(broadcast_if_small(cells, 2 * plan.size), "cell")
        .where("point >= first_point AND point < first_point + blocks")
        .select("first_point", "slot")
    )
    ranked = (
        OrderedGroups.of(assignments, ["first_point"], ["slot"]).with_rank("rank").rows
    )
    return ranked.selectExpr("slot", "first_point + rank AS block")


def _compute_block_spans(
    sizes: DataFrame, plan: MaterializedResult, block_words: int
) -> DataFrame:
    """Compute the document spans that make up each ``block``."""
    epochs = explode(expr("sequence(0, (quota - 1) DIV source_size)"))
    doc_epochs = (
        join_null_safe(
            sizes.where(col("size") > 0), broadcast_if_small(*plan), ["source"]
        )
        .where(col("quota") > 0)
        .select(*sizes.columns, "quota", "first_point", epochs.alias("epoch"))
        .withColumn("draw", _epoch_hash("key", "epoch"))
        .drop("key")
    )
    streams = OrderedGroups.of(doc_epochs, ["first_point"], ["epoch", "draw", "row"])
    block_range_sql = f"sequence(begin DIV {block_words}, (stop - 1) DIV {block_words})"
    block_begin = col("number") * block_words
    span_begin = greatest("begin", block_begin)
    return (
        streams.with_total_before("begin", col("size"))
        .rows.where("begin < quota")
        .withColumn("stop", expr("least(begin + size, quota)"))
        .withColumn("number", explode(expr(block_range_sql)))
        .withColumns(
            {
                "block": col("first_point") + col("number"),
                "offset": span_begin - block_begin,
                "start": span_begin - col("begin"),
                "length": least("stop", block_begin + block_words) - span_begin,
            }
        )
    )


@dataclass(frozen=True)
class SourceMix:
    """A scheduled mix of documents; see ``mix_sources``."""

    _docs: DataFrame
    _sizes: DataFrame
    _plan: MaterializedResult
    _spans: DataFrame
    _seed: int

    def spans(self) -> DataFrame:
        """Return each document span (``start``, ``length`` in words) with its slot and offset."""
        return self._spans.select(
            "slot", "offset", "source", "epoch", "doc_id", "start", "length"
        )

    def usage(self) -> DataFrame:
        """Return each input row's size, source size, source target and total words ``taken``."""
        words_taken = self._spans.groupBy("row").agg(F.sum("length").alias("taken"))
        planned = join_null_safe(
            self._sizes, broadcast_if_small(*self._plan), ["source"]
        )
        doc_usage = planned.join(words_taken, "row", "left").fillna({"taken": 0})
        return doc_usage.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def documents(self) -> DataFrame:
        """Return whole input rows, unordered, once per time the mix includes their middle word.

        A source may therefore miss its target by half a document. Rows with the same id and text
        get the same number of copies. Only each source's cutoff position is joined, which avoids
        shuffling the text.
        """
        midpoints = self._spans.where("size DIV 2 BETWEEN start AND start + length - 1")
        cutoffs = midpoints.groupBy("source").agg(
            F.max(struct("epoch", "draw")).alias("last")
        )
        keyed_docs = self._docs.where(has_word(col("text"))).select(
            struct("*").alias("row"),
            "source",
            _content_key(self._docs, self._seed).alias("key"),
        )
        in_last_epoch = _epoch_hash("key", "last.epoch") <= col("last.draw")
        num_copies = col("last.epoch").cast("int") + in_last_epoch.cast("int")
        joined = join_null_safe(
            keyed_docs, broadcast_if_small(*materialize(cutoffs)), ["source"]
        )
        return joined.select(inline(array_repeat("row", num_copies)))


def mix_sources(
    docs: DataFrame,
    weight: Column,
    budget_ratio: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    seed: int = 42,
) -> SourceMix:
    """Mix sources by ``weight``, targeting ``budget_ratio`` times the word count of ``docs``.

    ``weight`` is an expression over ``source`` and ``source_size``, such as ``named_weights`` or
    ``F.sqrt("source_size")``. Sources without a positive finite weight are excluded. A document is
    used at most ``max_epochs`` times, and any resulting shortfall is redistributed by weight.
    Each source meets its target to the nearest word, so its last block may be partial.

    A null source is treated as a regular source. Null texts and texts without words have size 0
    and are never sampled; long texts can span multiple blocks. Duplicate rows and rows with null
    ids each count as a separate document. The mix depends only on ``doc_id``, ``text``, ``source``
    and ``seed``, not on other columns or the file layout. Empty input produces an empty mix.
    """
    sizes = materialize(
        docs.select(
            "doc_id",
            "source",
            size(words(coalesce("text", lit("")))).cast("long").alias("size"),
            _content_key(docs, seed).alias("key"),
            monotonically_increasing_id().alias("row"),
        )
    ).rows
    plan = materialize(
        _plan_sources(sizes, weight, budget_ratio, max_epochs, block_words)
    )
    spans = _compute_block_spans(sizes, plan, block_words).join(
        _schedule_blocks(plan), "block"
    )
    return SourceMix(docs, sizes, plan, spans, seed)
