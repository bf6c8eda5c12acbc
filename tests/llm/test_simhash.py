"""Tests for SimHash clustering against a brute-force pairwise comparison."""

import itertools
import random
import re
from collections import Counter

import pytest
import xxhash

from meterline.llm import jobs, simhash
from meterline.llm.simhash import (
    SimHashConfig,
    find_hamming_edges,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from meterline.session import configured
from meterline.sources.workspace import materialize
from tests.llm.corpus import (
    MULTI_PARTITION_SETTINGS,
    make_edge_case_rows,
    generate_prose,
    reference_connected_components,
    table,
    to_sorted_tuples,
    with_clashing_columns,
    split_into_words,
)


def reference_fingerprint(text):
    words = split_into_words(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_near_pairs(fingerprints, radius):
    pairs = itertools.combinations(set(fingerprints), 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= radius]


def reference_clusters(rows):
    doc_fingerprints = [
        (doc_id, reference_fingerprint(text)) for doc_id, text, *_ in rows
    ]
    fingerprints = [fp for _, fp in doc_fingerprints]
    components = reference_connected_components(
        fingerprints, brute_force_near_pairs(fingerprints, 3)
    )
    for doc_id, fp in doc_fingerprints:
        member_ids = [
            other_id
            for other_id, other_fp in doc_fingerprints
            if components[other_fp] == components[fp]
        ]
        component_id = min(
            (member_id for member_id in member_ids if member_id is not None),
            default=None,
        )
        yield doc_id, f"{fp:016x}", component_id, len(member_ids)


def generate_fingerprints(radius):
    """Generate random walks with some steps within ``radius``, plus a dense cluster sharing 56 bits."""
    rng = random.Random(radius)
    fingerprints = {0, 1, 2**63, 2**64 - 1}
    for _ in range(40):
        fp = rng.getrandbits(64)
        for _ in range(8):
            fingerprints.add(fp)
            fp ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, radius + 2))
            )
    fingerprints.update(fp ^ low_bits for low_bits in rng.sample(range(256), 150))
    return [fp - (fp >> 63 << 64) for fp in fingerprints]


@pytest.mark.parametrize("radius", [0, 3, 6])
def test_small_tiles_and_buckets_preserve_connected_components(spark, radius):
    fingerprints = generate_fingerprints(radius)
    nodes = materialize(table(spark, zip(fingerprints), "node long"))
    edges = find_hamming_edges(
        nodes, SimHashConfig(radius=radius, bucket_rows=40, tile_rows=5)
    ).collect()
    expected = reference_connected_components(
        fingerprints, brute_force_near_pairs(fingerprints, radius)
    )
    assert reference_connected_components(fingerprints, edges) == expected


@pytest.mark.parametrize(
    ("buckets", "tables"), [(1, 4), (2**16, 4), (2**20, 10), (2**30, 20)]
)
def test_any_three_bit_flips_leave_at_least_one_mask_unaffected(buckets, tables):
    masks = simhash._block_masks(3, buckets)
    assert len(masks) == tables
    for bits in itertools.combinations(range(64), 3):
        flipped = sum(1 << bit for bit in bits)
        assert any(not mask & flipped for mask in masks)


def test_tiles_are_bounded_and_paired_only_by_similar_popcount(spark):
    nodes = materialize(table(spark, zip(generate_fingerprints(3)), "node long"))
    for tile_pair in simhash._build_tile_pairs(
        nodes, SimHashConfig(tile_rows=10)
    ).collect():
        [left_popcount], [right_popcount] = (
            {(fp % 2**64).bit_count() for fp in tile} for tile in tile_pair
        )
        assert 0 <= right_popcount - left_popcount <= 3
        assert max(map(len, tile_pair)) <= 25


@pytest.mark.parametrize("settings", [{}, MULTI_PARTITION_SETTINGS])
def test_deduplicates_edge_case_rows_and_near_duplicates(spark, settings):
    base_text = generate_prose(1500, seed=9)
    rows = make_edge_case_rows() + [
        (200 + n, f"{base_text} {generate_prose(n, n)}", "s") for n in range(12)
    ]
    rows += [(300 + n, "THE same\ttext again", "s") for n in range(15)] + [
        (None, base_text, "s")
    ]
    docs_df = with_clashing_columns(table(spark, rows))
    with configured(spark, settings):
        groups = find_near_duplicate_groups(docs_df).collect()
        deduped_df = drop_near_duplicates(docs_df)
        deduped_rows = deduped_df.collect()

    assert to_sorted_tuples(groups) == to_sorted_tuples(reference_clusters(rows))
    assert len({row.fingerprint for row in groups if row.component_id == 200}) > 1
    assert deduped_df.columns == docs_df.columns
    assert Counter(row[:3] for row in deduped_rows) <= Counter(rows)
    representatives = {
        (row.component_id, row.fingerprint)
        for row in groups
        if row[0] == row.component_id
    }
    actual = [
        (row.doc_id, f"{reference_fingerprint(row.text):016x}") for row in deduped_rows
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(representatives)


def test_empty_table(spark):
    assert find_near_duplicate_groups(table(spark, [])).isEmpty()
    assert drop_near_duplicates(table(spark, [])).isEmpty()


def test_job_matches_brute_force_reference(spark, small):
    expected = reference_clusters(jobs.read_documents(spark, small).collect())
    assert to_sorted_tuples(jobs.simhash_near_dedup(spark, small)) == to_sorted_tuples(
        expected
    )
