"""Tests for embedding near-duplicate detection against a brute-force reference."""

import math

import numpy as np
import pytest

from meterline.llm import cell_search, embedding_dedup, jobs
from meterline.llm.embedding_dedup import SearchConfig, find_near_duplicates
from meterline.llm.multi_index import (
    Crowds,
    MultiIndex,
    either_probes_other,
    normalize_rows,
)
from meterline.session import configured
from tests.llm.corpus import (
    MULTI_PARTITION_SETTINGS,
    reference_connected_components,
    table,
    to_sorted_tuples,
    with_clashing_columns,
)

EMBEDDING_SCHEMA = "vec_id long, embedding array<float>"


def random_vectors(count, seed):
    return normalize_rows(np.random.default_rng(seed).standard_normal((count, 32)))


def rotate_vectors(vectors, cosine, seed):
    noise = random_vectors(len(vectors), seed)
    orthogonal = normalize_rows(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def search(spark, vectors, **options):
    result = find_near_duplicates(
        table(spark, enumerate(vectors.tolist()), EMBEDDING_SCHEMA),
        SearchConfig(**options),
    )
    return sorted(map(tuple, result.rows.collect())), result


def brute_force_dedup(vectors):
    unit_vectors = normalize_rows(vectors.astype(np.float32))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    roots = reference_connected_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    return [(i, int(adjacency[i].sum()), roots[i], roots[i] == i) for i in roots]


def test_nearest_cells_are_ordered_by_distance():
    vectors = random_vectors(300, seed=1)
    index = MultiIndex.fit(vectors, 7, np.random.default_rng(1))
    centroids = np.array(
        [[*first, *second] for first in index.first for second in index.second]
    )
    ranked_cells = np.linalg.norm(vectors[:, None] - centroids, axis=2).argsort(axis=1)
    for count in (1, 5, 49):
        assert np.array_equal(
            index.nearest_cells(vectors, count), ranked_cells[:, :count]
        )


def test_finds_pairs_just_above_threshold_and_none_below(spark):
    base = random_vectors(1600, seed=2)
    vectors = np.vstack(
        [
            base,
            rotate_vectors(base[:600], 0.9005, 3),
            rotate_vectors(base[600:1200], 0.8995, 4),
        ]
    )
    rows, result = search(spark, vectors, cell_rows=8, task_values=300_000)
    degrees, true_degrees = (
        np.array([row[1] for row in r]) for r in (rows, brute_force_dedup(vectors))
    )

    assert np.all(degrees <= true_degrees) and true_degrees.sum() == 1200
    assert degrees.sum() >= 0.95 * 1200
    assert result.recall >= 0.98
    assert result.visits < 0.2 * len(vectors) / 8


def test_index_tuned_for_large_table_maintains_recall_on_held_out_vectors():
    index, num_probes = embedding_dedup._tune_index(
        random_vectors(6000, seed=13), 10**8, SearchConfig()
    )
    held_out = random_vectors(3000, seed=14)
    probed_cells = (
        index.nearest_cells(vectors, num_probes)
        for vectors in (held_out, rotate_vectors(held_out, 0.9, 15))
    )
    assert either_probes_other(*probed_cells).mean() >= 0.97


def test_probe_count_increases_until_target_recall_is_met(spark, monkeypatch):
    monkeypatch.setattr(MultiIndex, "visits_for_recall", lambda *_: 2)
    base = random_vectors(200, seed=5)
    rows, result = search(
        spark, np.vstack([base, rotate_vectors(base, 0.91, 6)]), cell_rows=8
    )
    assert result.visits > 2
    assert (
        result.recall == pytest.approx(sum(row[1] for row in rows) / 400)
        and result.recall >= 0.98
    )


def test_all_pairs_in_dense_cluster_meet_similarity_threshold():
    centres = np.repeat(random_vectors(3, seed=9), 40, axis=0)
    vectors = np.vstack(
        [rotate_vectors(centres, cosine, 10) for cosine in (0.999, 0.976, 0.973, 0.9)]
    )
    labels = Crowds.find(vectors, 0.9, least_share=0.05).of(vectors)
    assert min(labels[:120]) >= 0 and max(labels[-120:]) == -1
    assert (vectors @ vectors.T)[
        (labels[:, None] == labels) & (labels >= 0)
    ].min() >= 0.9


def test_skips_pairwise_comparison_within_dense_cluster(spark, monkeypatch):
    def spy_on_tasks(*args):
        task_dfs.append(original_tasks(*args))
        return task_dfs[-1]

    task_dfs, original_tasks = [], cell_search._tasks
    monkeypatch.setattr(cell_search, "_tasks", spy_on_tasks)
    cluster = rotate_vectors(
        np.repeat(random_vectors(1, seed=11), 3000, axis=0), 0.999, 12
    )
    rows, _ = search(spark, cluster, task_values=32 * 100)
    assert rows == [(vec_id, 2999, 0, vec_id == 0) for vec_id in range(3000)]
    assert task_dfs[0].count() == 3000


@pytest.mark.parametrize("closeness", [(0.995, 0.98), (0.999, 0.93), (0.96, 0.95)])
def test_large_cluster_split_across_tasks_matches_brute_force(spark, closeness):
    base = random_vectors(400, seed=7)
    centre = np.repeat(base[:1], 125, axis=0)
    cluster = np.vstack(
        [rotate_vectors(centre, cosine, 30 + i) for i, cosine in enumerate(closeness)]
    )
    chain = [base[1:2]]
    for step in range(6):
        chain.append(rotate_vectors(chain[-1], 0.97, 20 + step))
    vectors = np.vstack([base, cluster, cluster[:40], 3 * base[2:9], *chain])
    with configured(spark, MULTI_PARTITION_SETTINGS):
        size_options = {"cell_rows": 30, "crowd_rows": 20, "task_values": 32 * 100}
        rows, _ = search(spark, vectors, target_recall=1.0, **size_options)
    assert rows == brute_force_dedup(vectors)


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0, 0.0],
        [1.0, None, 0.0],
        [math.nan, 0, 0],
        [math.inf, 0, 0],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        *[(20, [1.0, 0.0, 0.0])] * 2,
        (21, [1e308, 1e307, -0.0]),
        (22, [5e-324, 0.0, 0.0]),
        (None, [2.0, 0.1, 0.0]),
        (30, [1.0, 0.0]),
        (31, [1.0, 0.1]),
        (32, [1.0, 0.0, 0.0, 0.0]),
        (33, [-1.0, 0.0, 0.0]),
        (None, [0.0, 1.0, 0.0]),
    ]
    embeddings_df = with_clashing_columns(
        table(spark, rows, "vec_id long, embedding array<double>")
    )
    assert to_sorted_tuples(
        find_near_duplicates(embeddings_df).rows
    ) == to_sorted_tuples(
        [
            *((vec_id, 0, vec_id, True) for vec_id in [*range(12), 32, 33]),
            *((vec_id, 4, 20, vec_id == 20) for vec_id in (20, 20, 21, 22, None)),
            (30, 1, 30, True),
            (31, 1, 30, False),
            (None, 0, None, False),
        ]
    )


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [2.0])]])
def test_handles_empty_and_single_row_tables(spark, rows):
    result = find_near_duplicates(table(spark, rows, EMBEDDING_SCHEMA))
    assert to_sorted_tuples(result.rows) == [(1, 0, 1, True)] * len(rows)
    assert result.recall is None


def test_job_matches_brute_force(spark, small):
    input_rows = (
        spark.read.parquet(f"{small}/embeddings.parquet").orderBy("vec_id").collect()
    )
    actual_df = jobs.embedding_near_dedup(spark, small).drop("measured_recall")
    assert to_sorted_tuples(actual_df) == to_sorted_tuples(
        brute_force_dedup(np.array([row.embedding for row in input_rows]))
    )
