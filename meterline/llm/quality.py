"""Threshold-based quality rules, compiled into a single projection of built-in functions."""

import math
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    col,
    concat_ws,
    get,
    length,
    lit,
    lower,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from meterline.llm.text import has_word, let, text_or_empty, sliding_windows, words

REPEAT_WINDOW_WORDS = 5


class QualityRule(NamedTuple):
    """Inclusive bounds on one of the ``signals``, or on its ratio to the signal named by ``per``.

    The rule is skipped if the text has fewer than ``from_words`` words or the denominator is zero.
    """

    name: str
    signal: str
    per: str | None = None
    least: float = -math.inf
    most: float = math.inf
    from_words: int = 0


TOO_SHORT = QualityRule("too_short", "n_words", least=10)
REPEATED_PHRASES = QualityRule(
    "repeated_phrases", "n_repeat_words", "n_words", most=0.2
)

# Based on the Gopher rules (Rae et al., 2021), relaxed for short texts and long compound words.
RULES = (
    TOO_SHORT,
    REPEATED_PHRASES,
    QualityRule("word_length", "word_chars", "n_words", least=2, most=12),
    QualityRule("symbols", "n_symbols", "n_words", most=0.1),
    QualityRule("capitals", "n_capitals", "word_chars", most=0.4),
    QualityRule("stop_words", "n_stop_words", "n_words", least=0.02, from_words=50),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", most=0.5),
    QualityRule("bullet_lines", "n_bullet_lines", "n_lines", most=0.9, from_words=50),
    QualityRule(
        "ellipsis_lines", "n_ellipsis_lines", "n_lines", most=0.3, from_words=50
    ),
)

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    the of and to a in is that it for was on with as by be this are at from have
    der die und den von zu das mit sich des auf für ist im dem nicht ein eine als
    de la le et les en un du une que pour est dans qui par sur pas au avec
    el y los se las del por con no una su para al es lo
    """.split())


def _count_words_in_repeated_phrases(ngrams: Column) -> Column:
    """Count the words covered by repeated n-grams, sorting to make duplicates adjacent."""

    def find_duplicate_starts(ordered: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["phrase"].isin(
                *(get(ordered, i + delta)["phrase"] for delta in (-1, 1))
            )

        return sort_array(F.filter(ordered, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        width = lit(REPEAT_WINDOW_WORDS)
        counts = transform(
            starts, lambda start, i: F.least(width, start - get(starts, i - 1))
        )
        return aggregate(counts, lit(0), lambda acc, x: acc + x)

    indexed = transform(
        ngrams, lambda p, i: struct(p.alias("phrase"), i.alias("start"))
    )
    return let(let(sort_array(indexed), find_duplicate_starts), count_covered_words)


def _count_repeat_words(tokens: Column) -> Column:
    """Count the words in repeated n-grams.

    Most texts have no repeats, so n-gram strings are only built when there are duplicate hashes.
    """
    hashes = sliding_windows(tokens, REPEAT_WINDOW_WORDS, xxhash64)
    all_distinct = size(array_distinct(hashes)) > size(tokens) - REPEAT_WINDOW_WORDS
    ngrams = sliding_windows(
        tokens, REPEAT_WINDOW_WORDS, lambda *window: concat_ws(" ", *window)
    )
    return when(all_distinct, 0).otherwise(_count_words_in_repeated_phrases(ngrams))


def signals(text: Column, stop_words: Collection[str] = STOP_WORDS) -> Column:
    """Return a struct of the counts used by quality rules. Blank lines are not counted."""

    def compute_counts(parts: Column) -> Column:
        tokens, lines = parts["words"], parts["lines"]

        def count_matching_lines(pattern: str) -> Column:
            return size(F.filter(lines, lambda line: line.rlike(pattern)))

        counts = {
            "n_words": size(tokens),
            "word_chars": length(array_join(tokens, "")),
            "n_symbols": regexp_count(text, lit(r"[#*$%&|<>]")),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": let(tokens, _count_repeat_words),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_stop_words": size(
                F.filter(tokens, lambda w: lower(w).isin(sorted(stop_words)))
            ),
            "n_lines": size(lines),
            "n_bullet_lines": count_matching_lines(r"^\s*[-*•‣◦]\s"),
            "n_ellipsis_lines": count_matching_lines(r"(?:\.\.\.|…)\s*$"),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    lines = F.filter(split(text, "\n"), has_word)
    return let(struct(words(text).alias("words"), lines.alias("lines")), compute_counts)


def broken_rules(metrics: Column, rules: Sequence[QualityRule]) -> Column:
    """Return the names of the ``rules`` that a ``signals`` struct violates, in rule order."""

    def name_if_violated(rule: QualityRule) -> Column:
        value = try_divide(
            metrics[rule.signal], metrics[rule.per] if rule.per else lit(1)
        )
        applies = metrics["n_words"] >= rule.from_words
        return when(applies & ~value.between(rule.least, rule.most), rule.name)

    return array_compact(array(*map(name_if_violated, rules)).cast("array<string>"))


def assess_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``signals`` counts, ``broken_rules`` and ``kept`` flag.

    Null text is treated as empty, so all its counts are zero. Texts are never truncated, and
    bounds are inclusive. Duplicate rows and null ids are preserved. Columns other than ``doc_id``
    and ``text`` are ignored, and empty input returns no rows. Pass ``stop_words`` for languages
    that the default list does not cover.
    """
    signals_df = docs.select(
        "doc_id", signals(text_or_empty("text"), stop_words).alias("signals")
    )
    failures = broken_rules(col("signals"), rules)
    return signals_df.select(
        "doc_id",
        "signals.*",
        failures.alias("broken_rules"),
        (size(failures) == 0).alias("kept"),
    )


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Filter to the rows that ``assess_quality`` marks as ``kept``, preserving all columns."""
    metrics = signals(text_or_empty("text"), stop_words)
    return docs.where(
        let(metrics, lambda counts: size(broken_rules(counts, rules)) == 0)
    )
