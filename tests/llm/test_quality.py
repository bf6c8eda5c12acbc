"""Tests for quality signals against reference counts, and for quality rules against labels."""

import random
import re
from collections import Counter

import pytest

from meterline.llm import jobs
from meterline.llm.quality import QualityRule, assess_quality, drop_low_quality
from tests.llm.corpus import (
    make_edge_case_rows,
    generate_prose,
    table,
    to_sorted_tuples,
    with_clashing_columns,
    split_into_words,
)
from tests.support import column, get_physical_plan

COUNT_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]

# Synthetic low-quality texts, keyed by the single rule that each one violates.
LOW_QUALITY_TEXTS = {
    "too_short": generate_prose(9, seed=1),
    "repeated_phrases": f"{generate_prose(30, seed=2)} " * 2,
    "word_length": " ".join(f"{'long' * 5}{i}" for i in range(20)),
    "symbols": generate_prose(40, seed=3).replace(" ", " | "),
    "capitals": generate_prose(80, seed=4).upper(),
    "stop_words": " ".join(f"item{i}" for i in range(60)),
    "repeated_lines": "".join(
        f"{generate_prose(20, seed)}\nshare\nprint\n" for seed in range(6)
    ),
    "bullet_lines": "\n".join(f"• {generate_prose(10, seed)}" for seed in range(8)),
    "ellipsis_lines": "\n".join(f"{generate_prose(10, seed)}..." for seed in range(8)),
}


def reference_counts(doc_id, text, *_):
    words = split_into_words(text)
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    lines = [line for line in (text or "").split("\n") if split_into_words(line)]
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    n_dup_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
    )


def test_counts_match_reference_for_edge_case_and_repetitive_texts(spark):
    rng = random.Random(1)
    fragments = ["a ", "b ", "a\n", "#\r\n", "ab\t", "\n"]
    rows = make_edge_case_rows() + [
        (n, "".join(rng.choices(fragments, k=n % 70)), "") for n in range(500, 800)
    ]
    assessed_df = assess_quality(with_clashing_columns(table(spark, rows)))
    assert to_sorted_tuples(assessed_df.select(COUNT_COLUMNS)) == to_sorted_tuples(
        reference_counts(*row) for row in rows
    )


def test_each_low_quality_text_violates_only_its_rule(spark):
    rows = [
        *LOW_QUALITY_TEXTS.items(),
        ("clean", generate_prose(200, seed=5)),
        ("brief", generate_prose(10, seed=6)),
    ]
    assessed_df = assess_quality(table(spark, rows, "doc_id string, text string"))
    expected = [(name, [name], False) for name in LOW_QUALITY_TEXTS] + [
        ("clean", [], True),
        ("brief", [], True),
    ]
    assert to_sorted_tuples(
        assessed_df.select("doc_id", "broken_rules", "kept")
    ) == to_sorted_tuples(expected)


@pytest.mark.parametrize(("between", "kept"), [(40, True), (39, False)])
def test_threshold_is_inclusive(spark, between, kept):
    text = f"{generate_prose(5, seed=1)} {generate_prose(between, seed=2)} {generate_prose(5, seed=1)}"
    assert column(assess_quality(table(spark, [(1, text, "")])), "kept") == [kept]


def test_rules_and_stop_words_are_configurable(spark):
    docs_df = table(spark, [(1, "Och sedan", ""), (2, "and then", ""), (3, "", "")])
    swedish_rules = [QualityRule("stop_words", "n_stop_words", "n_words", least=0.5)]
    assert sorted(
        column(drop_low_quality(docs_df, swedish_rules, ["och"]), "doc_id")
    ) == [1, 3]
    assert drop_low_quality(docs_df, []).count() == 3


def test_filter_preserves_all_columns_and_duplicate_rows(spark):
    docs_df = with_clashing_columns(table(spark, make_edge_case_rows()))
    assert to_sorted_tuples(drop_low_quality(docs_df)) == to_sorted_tuples(
        docs_df.where("text RLIKE ' the '")
    )


def test_empty_table(spark):
    assert assess_quality(table(spark, [])).isEmpty()
    assert drop_low_quality(table(spark, [])).isEmpty()


def test_job_runs_in_one_pass_without_shuffles_or_udfs(spark, small):
    plan = get_physical_plan(jobs.quality_rules(spark, small))
    assert not re.search("Exchange|Python|Pandas|Arrow|Generate", plan)
    assert plan.count(r"\S+") == 1


def test_job_matches_reference_counts_and_quality_labels(spark, medium):
    results_by_id = {
        row.doc_id: row for row in jobs.quality_rules(spark, medium).collect()
    }
    for doc in jobs.read_documents(spark, medium).collect():
        row = results_by_id[doc.doc_id]
        assert row[:6] == reference_counts(*doc)
        assert row.base_failed == (
            row.n_words < 10 or 100 * row.n_repeat_words > 20 * row.n_words
        )
        assert not (row.base_failed and row.kept)
    labels = spark.read.parquet(f"{medium}/labels.parquet").collect()
    eval_labels = [
        label for label in labels if not results_by_id[label.doc_id].base_failed
    ]
    assert sum(
        results_by_id[label.doc_id].kept != label.quality for label in eval_labels
    ) <= 0.01 * len(eval_labels)
