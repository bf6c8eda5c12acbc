"""Tests for running totals, connected components and bounded sampling."""

import itertools
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from meterline.llm.components import find_component_roots, spanning_edges
from meterline.llm.running_totals import OrderedGroups
from meterline.llm.sampling import bounded_sample
from meterline.session import configured
from meterline.sources.workspace import materialize
from tests.llm.corpus import (
    MULTI_PARTITION_SETTINGS,
    reference_connected_components,
    table,
    to_sorted_tuples,
)


def test_running_totals_split_skewed_key_and_preserve_null_key(spark):
    rows = [
        ("hot" if n % 3 else [None, "a", "z"][n % 9 // 3], n, n % 7)
        for n in range(3000)
    ]
    with configured(spark, MULTI_PARTITION_SETTINGS):
        groups = OrderedGroups.of(
            table(spark, rows, "key string, n int, x int"), ["key"], ["n"]
        )
        totals_df = groups.with_rank("rank").with_total_before("total", col("x")).rows
        actual = to_sorted_tuples(totals_df)
        max_partition_rows = (
            totals_df.groupBy(spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
        )

    expected = []
    for key in ("hot", None, "a", "z"):
        members = [row for row in rows if row[0] == key]
        totals = itertools.accumulate((row[2] for row in members), initial=0)
        expected += [
            (*row, rank, total)
            for rank, (row, total) in enumerate(zip(members, totals))
        ]
    assert actual == to_sorted_tuples(expected)
    assert max_partition_rows < 700


@given(st.lists(st.tuples(st.integers(-15, 15), st.integers(-15, 15)), max_size=40))
def test_spanning_edges_connect_each_node_to_component_minimum(edges):
    labels = reference_connected_components(itertools.chain(*edges), edges)
    actual = spanning_edges(np.array(edges, np.int64).reshape(-1, 2).T)
    assert dict(actual.T.tolist()) == {
        node: root for node, root in labels.items() if node != root
    }


@pytest.mark.parametrize("settings", [{}, MULTI_PARTITION_SETTINGS])
def test_finds_components_of_path_star_and_random_graphs(spark, settings):
    rng = random.Random(1)
    edges = [
        *itertools.pairwise(range(40)),
        *itertools.pairwise(rng.sample(range(100, 160), 60)),
        *((-(2**63) + leaf, 2**63 - 1) for leaf in range(200)),
        *((rng.randrange(500, 600), rng.randrange(500, 600)) for _ in range(70)),
        (7, 7),
        (1000, 1000),
    ]
    labels = reference_connected_components(itertools.chain(*edges), edges)
    with configured(spark, settings):
        roots_df = find_component_roots(
            table(spark, edges * 2, "left long, right long")
        ).rows
    assert to_sorted_tuples(roots_df) == to_sorted_tuples(
        pair for pair in labels.items() if pair[0] != pair[1]
    )


@pytest.mark.parametrize(("rows", "least"), [(0, 0), (100, 100), (20_000, 70)])
def test_sample_size_stays_within_bounds(spark, rows, least):
    sample_df = bounded_sample(materialize(spark.range(rows)), xxhash64("id"), 100)
    assert least <= sample_df.count() <= min(rows, 100)
