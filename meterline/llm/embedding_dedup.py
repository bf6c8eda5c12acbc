"""Near-duplicate detection for embeddings using an inverted multi-index.

Each distinct vector is assigned to one index cell and probes as many of its nearest cells as the
target recall requires. ``cell_search`` then verifies the candidate pairs.

Identical vectors are searched once. Members of a large cluster of near-duplicates (a "crowd") are
provably similar and are linked without pairwise comparison, which avoids quadratic cost.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exists,
    forall,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from meterline.llm.cell_search import (
    FINDINGS,
    as_matrix,
    split_batches,
    find_verified_edges,
)
from meterline.llm.components import label_components
from meterline.llm.multi_index import (
    Crowds,
    MultiIndex,
    either_probes_other,
    normalize_rows,
)
from meterline.llm.sampling import bounded_sample
from meterline.operators.combining import broadcast_if_small
from meterline.sources.frames import create_small_df
from meterline.sources.workspace import MaterializedResult, materialize

_SAMPLE_ROWS_PER_CODEWORD = 16
_CALIBRATION_ROWS = 2000


@dataclass(frozen=True)
class SearchConfig:
    """Similarity threshold and tuning parameters for the near-duplicate search.

    - ``threshold``: minimum cosine similarity for a match.
    - ``target_recall``: fraction of matches to find, even among those exactly at the threshold.
    - ``sample_rows``: maximum number of vectors used to fit the codebooks. A codebook has at most
      one sixteenth as many codewords, which bounds the size of the cell table.
    - ``audit_rows``: number of sampled vectors compared with all vectors to measure recall.
    - ``cell_rows``: target average number of vectors per cell.
    - ``crowd_rows``: minimum size for a cluster of near-duplicates to be treated as a crowd.
    - ``task_values``: approximate limit on the vector components a task holds for each side.
    """

    threshold: float = 0.9
    target_recall: float = 0.98
    sample_rows: int = 16_384
    audit_rows: int = 512
    cell_rows: int = 256
    crowd_rows: int = 1024
    task_values: int = 8_000_000
    seed: int = 42


class NearDuplicateResult(NamedTuple):
    """The labelled ``rows``, the number of cells probed per vector, and recall versus brute force.

    Recall is averaged over the evaluation queries that have matches, or is None if none do.
    """

    rows: DataFrame
    visits: int
    recall: float | None


def _is_valid_vector(vector: Column) -> Column:
    is_finite = forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    return is_finite & exists(vector, lambda value: value != 0)


def _hash_vector(vector: Column) -> Column:
    return struct(xxhash64(vector).alias("high"), xxhash64(lit(1), vector).alias("low"))


def _sample_training_vectors(
    distinct_vectors: MaterializedResult, config: SearchConfig
) -> np.ndarray:
    """Return a bounded sample of normalized vectors with the most common dimension."""
    sample_key = xxhash64(lit(config.seed), "vector")
    vectors = bounded_sample(
        distinct_vectors, sample_key, config.sample_rows
    ).toArrow()["vector"]
    lengths = pc.list_value_length(vectors)
    dimensions = pc.mode(lengths)[0]["mode"].as_py()
    return normalize_rows(
        as_matrix(vectors.filter(pc.equal(lengths, dimensions)), dimensions)
    )


def _tune_index(
    sample: np.ndarray, num_vectors: int, config: SearchConfig
) -> tuple[MultiIndex, int]:
    """Fit an index for ``num_vectors`` vectors and estimate the probe count for the target recall.

    Training vectors are closer to their codewords than unseen vectors and would overestimate
    recall, so the probe count is calibrated on a holdout set from the start of the sample.
    """
    rng = np.random.default_rng(config.seed)
    holdout_size = min(_CALIBRATION_ROWS, len(sample) // 4)
    max_codewords = math.ceil((len(sample) - holdout_size) / _SAMPLE_ROWS_PER_CODEWORD)
    num_codewords = min(
        math.ceil(math.sqrt(num_vectors / config.cell_rows)), max_codewords
    )
    index = MultiIndex.fit(sample[holdout_size:], num_codewords, rng)
    holdout = sample[np.arange(_CALIBRATION_ROWS) % max(holdout_size, 1)]
    return index, index.visits_for_recall(
        holdout, config.threshold, config.target_recall, rng
    )


def _index_vectors(
    distinct_vectors: DataFrame, index: MultiIndex, crowds: Crowds, num_probes: int
) -> DataFrame:
    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            vectors = normalize_rows(as_matrix(batch["vector"], index.dimensions))
            has_index_dims = (
                pc.list_value_length(batch["vector"]).to_numpy() == index.dimensions
            )
            batch = batch.append_column(
                "crowd", np.where(has_index_dims, crowds.of(vectors), -1)
            )
            cells = index.nearest_cells(vectors, num_probes).ravel()
            offsets = np.arange(len(batch) + 1) * num_probes
            yield batch.append_column("cells", pa.ListArray.from_arrays(offsets, cells))

    schema = f"{distinct_vectors.schema.toDDL()}, crowd int, cells array<int>"
    return materialize(distinct_vectors.mapInArrow(assign_cells, schema)).rows


def _measure_recall(
    indexed: DataFrame,
    index: MultiIndex,
    num_probes: int,
    queries: np.ndarray,
    threshold: float,
) -> float | None:
    """Measure the index's mean recall for ``queries`` against a brute-force search."""
    query_cells = index.nearest_cells(queries, num_probes)

    def count_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        true_counts, found_counts = np.zeros((2, len(queries)), np.int64)
        for batch in split_batches(batches):
            vectors = normalize_rows(as_matrix(batch["vector"], index.dimensions))
            cells = as_matrix(batch["cells"], num_probes)
            is_match = queries @ vectors.T >= threshold
            for query_id in np.flatnonzero(is_match.any(axis=1)):
                neighbours = np.flatnonzero(is_match[query_id])
                neighbours = neighbours[
                    (vectors[neighbours] != queries[query_id]).any(axis=1)
                ]
                true_counts[query_id] += len(neighbours)
                found_counts[query_id] += either_probes_other(
                    query_cells[[query_id]], cells[neighbours]
                ).sum()
        matched_ids = np.flatnonzero(true_counts)
        yield pa.record_batch(
            {
                "query": matched_ids,
                "links": true_counts[matched_ids],
                "found": found_counts[matched_ids],
            }
        )

    comparable = indexed.where(size("vector") == index.dimensions).select(
        "vector", "cells"
    )
    counts = comparable.mapInArrow(count_matches, "query long, links long, found long")
    recalls = counts.groupBy("query").agg(
        (F.sum("found") / F.sum("links")).alias("recall")
    )
    return recalls.agg(F.round(avg("recall"), 9)).first()[0]


def _search_neighbours(
    distinct_vectors: MaterializedResult, config: SearchConfig
) -> tuple[DataFrame, int, float | None]:
    """Index the vectors, add probes until the target recall is met, and verify the candidates."""
    if not distinct_vectors.size:
        return (
            create_small_df(distinct_vectors.rows.sparkSession, [], FINDINGS),
            0,
            None,
        )
    sample = _sample_training_vectors(distinct_vectors, config)
    index, num_probes = _tune_index(sample, distinct_vectors.size, config)
    min_crowd_fraction = config.crowd_rows / distinct_vectors.size
    queries = sample[: config.audit_rows]
    crowds = Crowds.find(
        sample[:_CALIBRATION_ROWS], config.threshold, min_crowd_fraction
    )
    while True:
        indexed = _index_vectors(distinct_vectors.rows, index, crowds, num_probes)
        recall = _measure_recall(indexed, index, num_probes, queries, config.threshold)
        if (
            recall is None
            or recall >= config.target_recall
            or num_probes == index.cells
        ):
            break
        num_probes = min(math.ceil(num_probes * 1.5), index.cells)
    rows_per_task = max(1, config.task_values // index.dimensions)
    return (
        find_verified_edges(indexed, num_probes, config.threshold, rows_per_task),
        num_probes,
        recall,
    )


def find_near_duplicates(
    embeddings: DataFrame, config: SearchConfig = SearchConfig()
) -> NearDuplicateResult:
    """Label each row's ``vec_id`` with ``n_links``, ``component_id`` and a ``kept`` flag.

    ``n_links`` counts the other rows found at or above the similarity threshold. Pairs below it
    never match, and identical vectors always do. ``component_id`` is the smallest id in the
    connected component, and the row with that id is marked as kept.

    An ``embedding`` that is null, empty, all zeros or has a null or non-finite value matches
    nothing, and vectors of different dimensions never match. Duplicate rows match each other and
    are all returned. A null id never identifies a component and is not marked as kept. Other
    columns are ignored, and empty input returns no rows.
    """
    vector = col("embedding")
    valid_vectors = embeddings.where(_is_valid_vector(vector)).select(
        vector.alias("vector")
    )
    vector_counts = valid_vectors.groupBy("vector").agg(count("*").alias("copies"))
    distinct_vectors = materialize(
        vector_counts.withColumn("node", monotonically_increasing_id())
    )
    matches, num_probes, recall = _search_neighbours(distinct_vectors, config)

    degrees = matches.groupBy("node").agg(F.sum("linked").alias("linked"))
    n_links = (zeroifnull("linked") + col("copies") - 1).alias("n_links")
    matched_nodes = materialize(
        distinct_vectors.rows.select(
            "node", "copies", _hash_vector(col("vector")).alias("digest")
        )
        .join(degrees, "node", "left")
        .select("digest", "node", n_links)
        .where(col("n_links") > 0)
    )
    digests = embeddings.select(
        "vec_id", when(_is_valid_vector(vector), _hash_vector(vector)).alias("digest")
    )
    members = digests.join(broadcast_if_small(*matched_nodes), "digest", "left").drop(
        "digest"
    )
    edges = matches.where("node != reaches").selectExpr(
        "node AS left", "reaches AS right"
    )
    labelled = label_components(materialize(members).rows, edges, "vec_id").select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        "component_id",
        coalesce(col("vec_id") == col("component_id"), lit(False)).alias("kept"),
    )
    return NearDuplicateResult(labelled, num_probes, recall)
