"""Inverted multi-index (Babenko and Lempitsky, 2012) for batches of unit vectors.

Each half of a vector is quantised with a separate codebook. Each pair of codewords defines a cell,
so two small codebooks partition the space into a large number of cells.
"""

import math
from typing import NamedTuple

import numpy as np

_KMEANS_ITERATIONS = 10
_ROWS_PER_STEP = 2048
_MIN_CLUSTER_ROWS = 4
_ROUNDING_MARGIN = 1e-9


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise ``vectors`` in double precision, avoiding overflow. Zero rows stay zero."""
    tiny = np.finfo(np.float64).smallest_subnormal
    rows = vectors.astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True, initial=tiny)
    rows /= np.maximum(np.sqrt(np.einsum("ij,ij->i", rows, rows)), tiny)[:, None]
    return rows


def _codeword_distances(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Return squared distances from each point to each codeword, minus a per-point constant."""
    return np.square(codebook).sum(axis=1) - 2 * points @ codebook.T


def _fit_codebook(
    points: np.ndarray, size: int, rng: np.random.Generator
) -> np.ndarray:
    """Fit k-means centroids. k-means++ seeding avoids multiple seeds per near-duplicate cluster."""
    seeds = []
    sq_distances = np.full(len(points), 4.0)
    while len(seeds) < size and sq_distances.any():
        seeds.append(
            points[rng.choice(len(points), p=sq_distances / sq_distances.sum())]
        )
        sq_distances = np.minimum(
            sq_distances, np.square(points - seeds[-1]).sum(axis=1)
        )
    codebook = np.array(seeds)
    batches = np.array_split(points, math.ceil(len(points) / _ROWS_PER_STEP))
    for _ in range(_KMEANS_ITERATIONS):
        labels = np.concatenate(
            [_codeword_distances(batch, codebook).argmin(axis=1) for batch in batches]
        )
        sums = np.zeros_like(codebook)
        counts = np.bincount(labels, minlength=len(codebook))
        np.add.at(sums, labels, points)
        codebook[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return codebook


def either_probes_other(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For paired ``nearest_cells`` rows, check whether either probes the other's assigned cell."""
    return (left == right[:, :1]).any(axis=1) | (right == left[:, :1]).any(axis=1)


class Crowds(NamedTuple):
    """Large near-duplicate clusters, tight enough that every pair of members is a match.

    Two vectors within half the threshold angle of a centre are within that angle of each other.
    """

    centres: np.ndarray
    least_cosine: float

    @classmethod
    def find(cls, sample: np.ndarray, threshold: float, least_share: float) -> "Crowds":
        """Find clusters covering at least ``least_share`` of a small ``sample``, largest first."""
        min_cosine = math.cos(math.acos(threshold) / 2) + _ROUNDING_MARGIN
        adjacency = sample @ sample.T >= min_cosine
        centres = []
        unassigned = np.ones(len(sample), bool)
        for row in np.argsort(-adjacency.sum(axis=1), kind="stable"):
            members = adjacency[row] & unassigned
            if members.sum() >= max(_MIN_CLUSTER_ROWS, least_share * len(sample)):
                centres.append(sample[members].mean(axis=0))
                unassigned &= ~members
        return cls(
            normalize_rows(np.reshape(centres, (-1, sample.shape[1]))), min_cosine
        )

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the index of the nearest cluster containing each vector, or -1 if none does."""
        cutoff = np.full((len(vectors), 1), self.least_cosine)
        return (
            np.hstack([cutoff, vectors @ self.centres.T])
            .argmax(axis=1)
            .astype(np.int32)
            - 1
        )


class MultiIndex(NamedTuple):
    """Codebooks for the first and second halves of a vector."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, num_codewords: int, rng: np.random.Generator
    ) -> "MultiIndex":
        """Fit up to ``num_codewords`` centroids for each half of the vectors in ``sample``."""
        return cls(
            *(
                _fit_codebook(half, num_codewords, rng)
                for half in np.array_split(sample, 2, 1)
            )
        )

    @property
    def dimensions(self) -> int:
        """The number of vector dimensions."""
        return self.first.shape[1] + self.second.shape[1]

    @property
    def cells(self) -> int:
        """The number of cells."""
        return len(self.first) * len(self.second)

    def nearest_cells(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """Return each vector's ``count`` nearest cells in order, starting with its assigned cell.

        This is the multi-sequence algorithm, vectorised across the batch. With both codebooks
        sorted by distance, the next nearest cell is the first unvisited cell in some row of the
        grid, so only that frontier is tracked and the rest of the grid is never evaluated.
        """
        codes, costs = [], []
        for half, codebook in zip(np.array_split(vectors, 2, axis=1), self):
            distances = _codeword_distances(half, codebook)
            codes.append(np.argsort(distances, axis=1, kind="stable")[:, :count])
            costs.append(np.take_along_axis(distances, codes[-1], axis=1))
        row_costs = costs[0]
        col_costs = np.pad(costs[1], [(0, 0), (0, 1)], constant_values=np.inf)

        vec_idx = np.arange(len(vectors))
        frontier = row_costs + col_costs[:, :1]
        next_col = np.zeros(row_costs.shape, np.intp)
        cells = np.empty((len(vectors), count), np.int32)
        for step in range(count):
            row = frontier[:, : step + 1].argmin(axis=1)
            col = next_col[vec_idx, row]
            cells[:, step] = (
                codes[0][vec_idx, row] * len(self.second) + codes[1][vec_idx, col]
            )
            next_col[vec_idx, row] = col + 1
            frontier[vec_idx, row] = (
                row_costs[vec_idx, row] + col_costs[vec_idx, col + 1]
            )
        return cells

    def visits_for_recall(
        self,
        vectors: np.ndarray,
        cosine: float,
        recall: float,
        rng: np.random.Generator,
    ) -> int:
        """Estimate how many cells to probe to reach ``recall`` on worst-case matching pairs.

        Each vector is paired with a copy rotated in a random direction to a similarity of exactly
        ``cosine``. Real matches are too rare in a sample, and are usually much more similar.
        """
        noise = rng.standard_normal(vectors.shape)
        orthogonal = normalize_rows(
            noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
        )
        rotated = normalize_rows(
            cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal
        )
        num_probes = 1
        while num_probes < self.cells:
            probed_cells = (
                self.nearest_cells(side, num_probes) for side in (vectors, rotated)
            )
            if either_probes_other(*probed_cells).mean() >= recall:
                return num_probes
            num_probes = math.ceil(num_probes * 1.2)
        return self.cells
