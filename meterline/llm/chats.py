"""Format chat logs as training text, deduplicating cumulative snapshots.

A service that logs every request stores one conversation many times, each a turn or two longer.
Rolling prefix hashes identify these snapshots and an anti-join removes them, so only conversations
that are not a prefix of another are rendered.

A log has one row per turn: ``conv_id``, ``turn``, ``role`` and ``text``.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    expr,
    length,
    lit,
    pmod,
    replace,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from meterline.llm.running_totals import OrderedGroups
from meterline.llm.text import text_or_empty
from meterline.operators.combining import broadcast_if_small
from meterline.sources.workspace import materialize

_UNKNOWN_ROLE = "unknown"
_MAX_TURN_INDEX = 2**63 - 1
_TURN_ORDER = ["turn", "high", "low"]


class ChatTemplate(NamedTuple):
    """Turn delimiters (ChatML by default) and the role whose turns count toward the loss."""

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    after_turn: str = "\n"
    trained_role: str = "assistant"


def _hash_turn(role: Column, text: Column) -> list[Column]:
    return [
        xxhash64(role, text).alias("high"),
        xxhash64(lit(1), role, text).alias("low"),
    ]


def _extract_turns(chat_log: DataFrame) -> DataFrame:
    turns = chat_log.where(col("conv_id").isNotNull()).select(
        "conv_id",
        coalesce(col("turn").cast("long"), lit(_MAX_TURN_INDEX)).alias("turn"),
        coalesce("role", lit(_UNKNOWN_ROLE)).alias("role"),
        text_or_empty("text").alias("text"),
    )
    return turns.select("*", *_hash_turn(col("role"), col("text")))


def _compute_prefix_hashes(turns: DataFrame, max_window_turns: int) -> DataFrame:
    """Return distinct turns, without text, with the preceding prefix's ``length`` and ``hash``.

    A prefix hash is the sum of one 88-bit ``term`` per turn, derived from the turn's position and
    content. Because it is a sum, it can be computed across tasks for conversations with more than
    ``max_window_turns`` rows. All other conversations use a single window, and thus one shuffle.
    """
    high_bits = xxhash64("length", "high").cast("decimal(20, 0)")
    term = high_bits * 2**24 + pmod(xxhash64("length", "low"), lit(2**24))
    turn_hashes = turns.select("conv_id", *_TURN_ORDER)
    turn_counts = turns.groupBy("conv_id").count()
    long_ids = materialize(
        turn_counts.where(col("count") > max_window_turns).select("conv_id")
    )

    turn_window = Window.partitionBy("conv_id").orderBy(_TURN_ORDER)
    prefixes = (
        turn_hashes.join(broadcast_if_small(*long_ids), "conv_id", "left_anti")
        .repartition("conv_id")
        .distinct()
        .withColumn("length", count("*").over(turn_window) - 1)
        .withColumn("hash", F.sum(term).over(turn_window) - term)
    )
    if long_ids.size:
        remaining_turns = turn_hashes.join(
            broadcast_if_small(*long_ids), "conv_id", "left_semi"
        ).distinct()
        groups = OrderedGroups.of(
            materialize(remaining_turns).rows, ["conv_id"], _TURN_ORDER
        )
        prefixes = prefixes.unionByName(
            groups.with_rank("length").with_total_before("hash", term).rows
        )
    return materialize(prefixes).rows.withColumn("term", term)


def _find_maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """Return ids of conversations that no other extends, keeping the smallest among duplicates."""
    conversation_hashes = prefixes.groupBy("conv_id").agg(
        count("*").alias("length"), F.sum("term").alias("hash")
    )
    deduplicated = conversation_hashes.groupBy("length", "hash").agg(
        F.min("conv_id").alias("conv_id")
    )
    proper_prefixes = (
        prefixes.where(col("length") > 0).select("length", "hash").distinct()
    )
    return deduplicated.join(proper_prefixes, ["length", "hash"], "left_anti").select(
        "conv_id"
    )


def _escape_markers(text: Column, template: ChatTemplate) -> Column:
    """Insert a space into template markers in ``text`` so it cannot inject a turn boundary."""
    for marker in (template.opening, template.closing):
        if len(marker) > 1:
            text = replace(text, lit(marker), lit(f"{marker[0]} {marker[1:]}"))
    return text


def _render_conversations(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Render each conversation part as text with its loss spans.

    Hashes and markers are added after the shuffle to minimize the amount of data shuffled.
    """

    def format_turn(turn: Column) -> Column:
        role, text = (
            _escape_markers(turn[name], template) for name in ("role", "text")
        )
        return struct(
            turn["turn"].alias("turn"),
            *_hash_turn(turn["role"], turn["text"]),
            concat(lit(template.opening), role, lit(template.after_role)).alias("head"),
            concat(text, lit(template.closing)).alias("body"),
            (turn["role"] == template.trained_role).alias("trained"),
        )

    def concat_turn(turn: Column) -> Column:
        return concat(turn["head"], turn["body"], lit(template.after_turn))

    def accumulate_spans(state: Column, turn: Column) -> Column:
        start = state["at"] + length(turn["head"])
        end = start + length(turn["body"])
        extended_spans = array_append(
            state["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(turn["trained"], extended_spans).otherwise(state["spans"])
        return struct(
            (end + len(template.after_turn)).alias("at"), spans.alias("spans")
        )

    empty_spans = array().cast("array<struct<start: long, end: long>>")
    initial_state = struct(lit(0).cast("long").alias("at"), empty_spans.alias("spans"))
    distinct_turns = collect_set(struct("turn", "role", "text"))
    sorted_turns = sort_array(transform(distinct_turns, format_turn)).alias("turns")
    parts = turns.groupBy("conv_id", "part").agg(sorted_turns)
    return parts.select(
        "conv_id",
        "part",
        size("turns").cast("long").alias("n_turns"),
        array_join(transform("turns", concat_turn), "").alias("text"),
        aggregate("turns", initial_state, accumulate_spans)["spans"].alias(
            "loss_spans"
        ),
    )


def format_chats(
    chat_log: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Render the conversations in ``chat_log`` that are not a prefix of a longer one.

    Conversations are compared by their ordered roles and texts, regardless of turn numbers; among
    duplicates, the smallest id is kept. Output columns are ``conv_id``, ``part``, ``n_turns``,
    ``text`` and ``loss_spans``, the code point ranges of the trained role's texts and closing
    markers. Each conversation is one row (part 0) unless it exceeds ``turns_per_part`` turns, in
    which case it is split into consecutive parts. Text is never truncated.

    Duplicate rows count once. Distinct rows sharing a turn number are all kept, ordered by hash.
    Null turns sort last, null roles become "unknown", null texts become empty, and rows with a null
    id are dropped. Other columns are ignored, and empty input returns no rows.
    """
    turns = _extract_turns(chat_log)
    turn_keys = ["conv_id", *_TURN_ORDER]
    part_keys = ["conv_id", "part"]
    prefixes = _compute_prefix_hashes(turns, turns_per_part).withColumn(
        "part", expr(f"length DIV {turns_per_part}")
    )
    all_parts = prefixes.where(col("length") % turns_per_part == 0).select(part_keys)
    retained_parts = broadcast_if_small(
        *materialize(all_parts.join(_find_maximal_conversations(prefixes), "conv_id"))
    )
    # Few turns fall beyond part 0. Looking up only those lets the texts be shuffled just once.
    overflow_turns = broadcast_if_small(
        *materialize(prefixes.where("part > 0").select(*turn_keys, "part"))
    )
    turns_with_part = turns.join(overflow_turns, turn_keys, "left").fillna({"part": 0})
    return _render_conversations(
        turns_with_part.join(retained_parts, part_keys, "left_semi"), template
    )
