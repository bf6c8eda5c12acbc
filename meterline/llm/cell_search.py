"""Verify candidate pairs from a cell-based vector index in tasks of bounded size.

An indexed table has one row per distinct ``vector``, with its ``node`` id, duplicate count
(``copies``), dense cluster id (``crowd``, or -1 for none) and the ``cells`` it probes. The first
probed cell is its primary cell, where it is indexed.

Neighbouring cells form a shard. Each task receives base vectors indexed in a shard (``residents``)
and query vectors probing it (``visitors``), and compares them per cell in double precision. It
returns neighbour counts and a spanning forest rather than the pairs. Skewed shards are split on
both sides. Vectors in the same dense cluster are known to match, so they are never compared.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    when,
)

from meterline.llm.components import spanning_edges
from meterline.llm.multi_index import normalize_rows
from meterline.operators.combining import broadcast_if_small
from meterline.sources.frames import create_small_df
from meterline.sources.workspace import materialize

FINDINGS = "node long, linked long, reaches long"

_BLOCK_ROWS = 1024
_COMPARISONS_PER_STEP = 1 << 19


def as_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow list array to a matrix, truncating or zero-padding each row to ``width``."""
    lengths = pc.list_value_length(lists).to_numpy()
    if np.all(lengths == width):
        return pc.list_flatten(lists).to_numpy().reshape(len(lists), width)
    matrix = np.zeros((len(lists), width))
    matrix[np.arange(width) < lengths[:, None]] = pc.list_flatten(
        pc.list_slice(lists, 0, width)
    )
    return matrix


def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into blocks small enough to compare with a codebook or sample at once."""
    for batch in batches:
        for start in range(0, len(batch), _BLOCK_ROWS):
            yield batch.slice(start, _BLOCK_ROWS)


def _plan_shards(indexed: DataFrame, task_rows: int) -> tuple[np.ndarray, DataFrame]:
    """Return the cell-to-shard mapping (-1 for empty cells) and each shard's split counts per side.

    A shard's base vectors are grouped by dense cluster (``hosts``) because each cluster has its own
    queries: the vectors outside it that probe one of its primary cells (``homes``).
    """
    cell_stats = (
        indexed.select("crowd", posexplode("cells").alias("step", "cell"))
        .groupBy("cell", "crowd")
        .agg(
            count_if(col("step") == 0).alias("residents"), count("*").alias("visitors")
        )
        .toArrow()
        .to_pandas()
    )
    nonempty_cells = cell_stats.groupby("cell").sum().query("residents > 0")
    load = nonempty_cells.visitors.to_numpy() / task_rows
    cell_to_shard = np.full(cell_stats.cell.max() + 1, -1, np.int32)
    cell_to_shard[nonempty_cells.index] = np.floor(np.cumsum(load) - load / 2)

    cell_stats["shard"] = cell_to_shard[cell_stats.cell]
    groups = cell_stats.groupby(["shard", "crowd"], as_index=False).sum()
    same_cluster_probes = groups.visitors.where(groups.crowd >= 0, 0)
    groups["visitors"] = (
        groups.groupby("shard").visitors.transform("sum") - same_cluster_probes
    )
    groups = groups.query("residents > 0")
    splits = np.maximum(
        np.rint(groups[["residents", "visitors"]] / task_rows), 1
    ).astype(int)
    primary_cells = (
        cell_stats.query("residents > 0").groupby(["shard", "crowd"]).cell.agg(list)
    )
    schema = (
        "shard int, hosts int, homes array<int>, resident_parts int, visitor_parts int"
    )
    rows = list(
        zip(
            groups.shard, groups.crowd, primary_cells, splits.residents, splits.visitors
        )
    )
    splits_df = create_small_df(indexed.sparkSession, rows, schema)
    return cell_to_shard, broadcast_if_small(splits_df, len(rows))


def _assign_to_shards(
    block: pa.RecordBatch, visits: int, cell_to_shard: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Emit each vector once as a base row, and as a query row per non-empty shard it probes.

    Each query row lists only the probed cells in its shard.
    """
    cells = as_matrix(block["cells"], visits)

    def build_batch(
        rows: np.ndarray, shards: np.ndarray, probes: pa.Array, is_base: bool
    ) -> pa.RecordBatch:
        vectors = block.drop_columns("cells").take(rows)
        routing = {
            "home": cells[rows, 0],
            "is_resident": np.full(len(rows), is_base),
            "shard": shards,
        }
        return pa.record_batch(
            dict(zip(vectors.column_names, vectors), cells=probes, **routing)
        )

    yield build_batch(
        np.arange(len(block)), cell_to_shard[cells[:, 0]], block["cells"], True
    )

    sorted_cells = np.sort(cells, axis=1)
    rows, columns = np.nonzero(cell_to_shard[sorted_cells] >= 0)
    probed_cells = sorted_cells[rows, columns]
    shards = cell_to_shard[probed_cells]
    offsets = np.flatnonzero(np.diff((rows << 32) + shards, prepend=-1))
    probes = pa.ListArray.from_arrays(
        np.append(offsets, len(probed_cells)), probed_cells
    )
    yield build_batch(rows[offsets], shards[offsets], probes, False)


def _tasks(indexed: DataFrame, visits: int, task_rows: int) -> DataFrame:
    """Build the task input rows, pairing each base split of a shard with each query split."""
    cell_to_shard, splits_df = _plan_shards(indexed, task_rows)
    cell_to_shard_broadcast = indexed.sparkSession.sparkContext.broadcast(cell_to_shard)

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_batches(batches):
            yield from _assign_to_shards(block, visits, cell_to_shard_broadcast.value)

    def assign_salt(splits_col: str, is_salted: Column) -> Column:
        salt = array(pmod(F.hash("node"), splits_col))
        return explode(
            when(is_salted, salt).otherwise(sequence(lit(0), col(splits_col) - 1))
        )

    schema = f"{indexed.schema.toDDL()}, home int, is_resident boolean, shard int"
    return (
        indexed.mapInArrow(route_batches, schema)
        .join(splits_df, "shard")
        .where("if(is_resident, hosts = crowd, hosts != crowd OR crowd < 0)")
        .where("hosts < 0 OR arrays_overlap(cells, homes)")
        .withColumn("resident_part", assign_salt("resident_parts", col("is_resident")))
        .withColumn("visitor_part", assign_salt("visitor_parts", ~col("is_resident")))
        .withColumn("width", size("vector"))
        .drop("crowd", "homes", "resident_parts", "visitor_parts")
    )


def _find_task_edges(
    task: pa.Table, visits: int, threshold: float
) -> Iterator[np.ndarray]:
    """Yield the task's edges in bounded chunks, as 2 x N arrays of (query, base) row indices.

    If two vectors probe each other's primary cells, only the lower node id's query emits the edge.
    """
    vectors = as_matrix(task["vector"], task["width"][0].as_py())
    nodes = task["node"].to_numpy()
    primary_cells = task["home"].to_numpy()
    is_base = task["is_resident"].to_numpy()
    base_rows = np.flatnonzero(is_base)
    query_rows = np.flatnonzero(~is_base)
    base_probes = as_matrix(task["cells"].take(base_rows), visits)
    query_probes = task["cells"].take(query_rows).combine_chunks()
    probe_rows = query_rows[query_probes.value_parent_indices().to_numpy()]
    probed_cells = query_probes.flatten().to_numpy()

    for cell in np.unique(primary_cells[base_rows]):
        in_cell = primary_cells[base_rows] == cell
        cell_base_rows = base_rows[in_cell]
        cell_query_rows = probe_rows[probed_cells == cell]
        base_vectors = normalize_rows(vectors[cell_base_rows])
        base_probe_keys = (cell_base_rows[:, None] << 32) + base_probes[in_cell]
        num_chunks = (
            len(cell_query_rows) * len(cell_base_rows) // _COMPARISONS_PER_STEP + 1
        )
        for chunk in np.array_split(cell_query_rows, num_chunks):
            rows, columns = np.nonzero(
                normalize_rows(vectors[chunk]) @ base_vectors.T >= threshold
            )
            if len(rows):
                src, dst = chunk[rows], cell_base_rows[columns]
                is_mutual = np.isin((dst << 32) + primary_cells[src], base_probe_keys)
                yield np.stack([src, dst])[:, ~is_mutual | (nodes[src] < nodes[dst])]


def _intra_cluster_edges(indexed: DataFrame) -> DataFrame:
    members = indexed.where(col("crowd") >= 0)
    clusters = members.groupBy("crowd").agg(
        F.sum("copies").alias("size"), F.min("node").alias("hub")
    )
    joined = members.join(broadcast_if_small(*materialize(clusters)), "crowd")
    return joined.select("node", col("size") - col("copies"), "hub")


def find_verified_edges(
    indexed: DataFrame, visits: int, threshold: float, task_rows: int
) -> DataFrame:
    """Verify candidate pairs and return partial neighbour counts and spanning forest edges.

    Each row has a ``node``, a partial count of its matching vectors (``linked``) and a node in the
    same component (``reaches``). A task holds at most about ``task_rows`` vectors per side.
    """

    def verify_candidates(task: pa.Table) -> pa.Table:
        nodes = task["node"].to_numpy()
        copies = task["copies"].to_numpy()
        match_counts, forests = np.zeros(len(task), np.int64), [
            np.empty((2, 0), np.int64)
        ]
        for edges in _find_task_edges(task, visits, threshold):
            np.add.at(match_counts, edges.ravel(), copies[edges[::-1]].ravel())
            forests.append(spanning_edges(nodes[edges]))
            if sum(forest.shape[1] for forest in forests) > 2 * len(task):
                forests = [spanning_edges(np.hstack(forests))]
        members, roots = spanning_edges(np.hstack(forests))
        matched_rows = np.flatnonzero(match_counts)
        return pa.table(
            {
                "node": np.concatenate([nodes[matched_rows], members]),
                "linked": np.concatenate(
                    [match_counts[matched_rows], np.zeros_like(members)]
                ),
                "reaches": np.concatenate([nodes[matched_rows], roots]),
            }
        )

    tasks_df = _tasks(indexed, visits, task_rows)
    grouped = tasks_df.groupBy(
        "shard", "hosts", "resident_part", "visitor_part", "width"
    )
    return materialize(
        grouped.applyInArrow(verify_candidates, FINDINGS).union(
            _intra_cluster_edges(indexed)
        )
    ).rows
