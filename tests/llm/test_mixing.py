"""Tests for source mixing: target redistribution, exact quotas and even interleaving."""

import itertools
import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit, sqrt

from meterline.llm import jobs
from meterline.llm.mixing import (
    cyclic_weights,
    find_golden_stride,
    mix_sources,
    named_weights,
)
from meterline.session import configured
from tests.llm.corpus import (
    MULTI_PARTITION_SETTINGS,
    make_edge_case_rows,
    generate_prose,
    table,
    to_sorted_tuples,
    with_clashing_columns,
    split_into_words,
)
from tests.support import get_physical_plan

SOURCES = ["hot"] * 20 + ["b"] * 8 + ["Z"] * 3 + [None] * 4 + ["é", "\uffff", "🙂", "a"]
SKEWED_DOCUMENTS = [
    (n, generate_prose(n * 7 % 90, n), SOURCES[n % len(SOURCES)]) for n in range(400)
]


def source_sizes(rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_into_words(text))
    return sizes


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sorted_sources, itertools.cycle([5, 2, 1])))
    targets = {}
    while True:
        scale = (sizes.total() - sum(targets.values())) / sum(weights.values())
        over_cap = [
            source for source in weights if weights[source] * scale > 3 * sizes[source]
        ]
        if not over_cap:
            return targets | {
                source: weight * scale for source, weight in weights.items()
            }
        for source in over_cap:
            targets[source] = 3 * sizes[source]
            del weights[source]


def assert_meets_targets(usage_rows, doc_rows):
    sizes = source_sizes(doc_rows)
    targets = reference_targets(sizes)
    sampled_words = Counter()
    expected = [
        (doc_id, len(split_into_words(text)), sizes[source])
        for doc_id, text, source in doc_rows
    ]
    assert to_sorted_tuples(row[:3] for row in usage_rows) == to_sorted_tuples(expected)
    for row in usage_rows:
        epochs = targets[row.source] / max(sizes[row.source], 1)
        assert row.target == pytest.approx(targets[row.source])
        assert (
            math.floor(epochs) * row.size
            <= row.taken
            <= min(math.ceil(epochs), 3) * row.size
        )
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= 0.5 + 1e-6
        for source, target in targets.items()
    )


@pytest.mark.parametrize("slots", [1, 2, 3, 100, 144, 30030, 2**40])
def test_golden_stride_is_coprime_with_slot_count(slots):
    assert math.gcd(find_golden_stride(slots), slots) == 1


def test_golden_stride_of_fibonacci_number_is_previous_term():
    assert find_golden_stride(832_040) == 514_229


def test_handles_edge_case_rows(spark):
    rows = [*make_edge_case_rows(), (500, " ", "wordless")]
    mix = jobs.build_production_mix(with_clashing_columns(table(spark, rows)))
    assert_meets_targets(mix.usage().collect(), rows)


def test_blocks_are_full_and_sources_are_evenly_interleaved(spark):
    spans_df = mix_sources(
        table(spark, SKEWED_DOCUMENTS), cyclic_weights(5, 2, 1), block_words=16
    ).spans()
    slots = defaultdict(list)
    for span in sorted(spans_df.collect(), key=lambda span: span[:2]):
        assert span.offset == sum(prev.length for prev in slots[span.slot])
        slots[span.slot].append(span)
    assert list(slots) == list(range(len(slots)))

    spans_by_source = defaultdict(list)
    seen = Counter()
    block_counts = Counter(block[0].source for block in slots.values())
    for slot, block in slots.items():
        [source] = {span.source for span in block}
        spans_by_source[source] += block
        seen[source] += 1
        assert (
            sum(span.length for span in block) == 16
            or seen[source] == block_counts[source]
        )
        assert all(
            abs(seen[s] - (slot + 1) * block_counts[s] / len(slots)) < 4
            for s in block_counts
        )

    for source_spans in spans_by_source.values():
        for prev, curr in itertools.pairwise(source_spans):
            at_doc_end = prev.start + prev.length == len(
                split_into_words(SKEWED_DOCUMENTS[prev.doc_id][1])
            )
            assert curr.start == (0 if at_doc_end else prev.start + prev.length)
            assert curr.epoch >= prev.epoch


def test_mix_depends_on_seed_but_not_partitioning_or_row_order(spark):
    def collect_spans(rows, seed):
        return to_sorted_tuples(
            mix_sources(table(spark, rows), cyclic_weights(5, 2, 1), seed=seed).spans()
        )

    baseline = collect_spans(SKEWED_DOCUMENTS, 1)
    with configured(spark, MULTI_PARTITION_SETTINGS):
        assert collect_spans(SKEWED_DOCUMENTS[::-1], 1) == baseline
    assert collect_spans(SKEWED_DOCUMENTS, 2) != baseline


def test_documents_are_repeated_by_rounded_epoch_count(spark):
    docs_df = with_clashing_columns(table(spark, SKEWED_DOCUMENTS))
    mix = jobs.build_production_mix(docs_df)
    resampled_df = mix.documents()
    repeat_counts = Counter(
        {
            row.doc_id: row.taken // row.size + (row.taken % row.size > row.size // 2)
            for row in mix.usage().where("size > 0").collect()
        }
    )
    assert resampled_df.columns == docs_df.columns
    assert to_sorted_tuples(
        row[:3] for row in resampled_df.collect()
    ) == to_sorted_tuples(
        SKEWED_DOCUMENTS[doc_id] for doc_id in repeat_counts.elements()
    )
    assert set(repeat_counts.values()) == {0, 1, 2, 3}


@pytest.mark.parametrize(
    ("weight", "share", "expected"),
    [
        (
            lambda: named_weights({"a": 3, None: 1, "b": math.nan}),
            0.2,
            {"a": 90, None: 30, "b": 0},
        ),
        (lambda: sqrt("source_size"), 1, {"a": 150, None: 150, "b": 300}),
        (lambda: lit(1), 9, {"a": 300, None: 300, "b": 1200}),
        (lambda: named_weights({}), 1, {"a": 0, None: 0, "b": 0}),
    ],
)
def test_weights_and_share_are_configurable(spark, weight, share, expected):
    rows = [
        (n, generate_prose(100, n), source)
        for n, source in enumerate(["a", None, *"bbbb"])
    ]
    usage_df = mix_sources(table(spark, rows), weight(), share).usage()
    assert dict(usage_df.groupBy("source").sum("taken").collect()) == expected


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_handles_tables_without_words(spark, rows):
    mix = jobs.build_production_mix(table(spark, rows))
    assert to_sorted_tuples(mix.usage()) == [(1, 0, 0, 0.0, 0, None)] * len(rows)
    assert mix.spans().isEmpty() and mix.documents().isEmpty()


def test_job_meets_targets_without_python_udfs(spark, medium):
    usage_df = jobs.source_mixing(spark, medium)
    docs_df = jobs.read_documents(spark, medium).select("doc_id", "text", "source")
    assert_meets_targets(usage_df.collect(), docs_df.collect())
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_physical_plan(usage_df)
    )
