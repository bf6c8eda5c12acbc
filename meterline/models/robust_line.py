"""Least absolute deviations (LAD) regression with a guaranteed bound on the optimality gap.

Each pass groups the points into a few thousand bins, none of which straddles the current line.
The bin centroids give that line's exact error. The best fit to the centroids gives a lower bound
on any line's error on the original points, because averaging never increases absolute error.
The search converges when the error meets the bound, usually after three passes.
"""

import math

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, greatest, least, lit, log2, signum

from meterline.errors import ModelError
from meterline.operators.moments import Moments
from meterline.operators.relations import Line
from meterline.operators.tally import WEIGHT, FrequencyTable

_X_BINS = 48
_RESIDUAL_BINS = 40
_MAX_PASSES = 60
_SEARCH_STEPS = 90
_GOLDEN_SECTION = (math.sqrt(5) - 1) / 2


def fit_lad_line(
    freq_table: FrequencyTable,
    moments: Moments,
    x: str,
    y: str,
    tolerance: float = 1e-4,
) -> tuple[Line, float] | None:
    """Return a line and its mean absolute error, within relative ``tolerance`` of the optimum.

    ``moments`` must be computed from ``freq_table``. Returns None if ``x`` has no variance.
    """
    line = Line.least_squares(moments, x, y)
    if line is None:
        return None
    rounding_tolerance = 1e-13 * max(map(abs, moments.range(y)))
    line_history = [line]
    for _ in range(_MAX_PASSES):
        weights, xs, ys = _compute_centroids(freq_table, moments, x, y, line_history)
        mae = float(weights @ np.abs(ys - (xs * line.slope + line.intercept)))
        next_line, lower_bound = _fit_weighted_line(weights, xs, ys, line.slope)
        if mae <= lower_bound * (1 + tolerance) + rounding_tolerance:
            return line, mae
        line = next_line
        line_history.append(line)
    raise ModelError(f"The robust fare line did not converge in {_MAX_PASSES} passes")


def _compute_centroids(
    freq_table: FrequencyTable,
    moments: Moments,
    x: str,
    y: str,
    line_history: list[Line],
) -> np.ndarray:
    """Return the row fraction, mean x and mean y of each bin.

    Points are binned by x and by residual magnitude, with narrower bins near the latest line. Bins
    are also split along every earlier line, so that the search cannot cycle.
    """
    x_min, x_max = moments.range(x)
    residual_scale = math.sqrt(moments.variance(y)) or 1.0
    magnitude = floor(2 * log2(F.abs(line_history[-1].residual(x, y)) / residual_scale))
    weight = col(WEIGHT)
    centroids_df = freq_table.entries.groupBy(
        floor((col(x) - x_min) / (x_max - x_min) * _X_BINS),
        least(greatest(magnitude, lit(-_RESIDUAL_BINS)), lit(0)),
        *(signum(line.residual(x, y)) for line in line_history),
    ).agg(
        (F.sum(weight) / moments.count).alias("share"),
        (F.sum(weight * col(x)) / F.sum(weight)).alias("x"),
        (F.sum(weight * col(y)) / F.sum(weight)).alias("y"),
    )
    return np.array(centroids_df.select("share", "x", "y").collect()).T


def _fit_weighted_line(
    weights: np.ndarray, xs: np.ndarray, ys: np.ndarray, initial_slope: float
) -> tuple[Line, float]:
    """Fit a weighted LAD line by golden-section search and return it with its mean absolute error.

    For a given slope the best intercept is a weighted median, and the error is convex in the slope.
    """

    def fit_intercept(slope: float) -> tuple[Line, float]:
        offsets = ys - slope * xs
        intercept = np.quantile(offsets, 0.5, weights=weights, method="inverted_cdf")
        return Line(slope, float(intercept)), float(
            weights @ np.abs(offsets - intercept)
        )

    def loss(slope: float) -> float:
        return fit_intercept(slope)[1]

    radius = 1.0
    while min(loss(initial_slope - radius), loss(initial_slope + radius)) < loss(
        initial_slope
    ):
        radius *= 4
    low = initial_slope - radius
    high = initial_slope + radius
    for _ in range(_SEARCH_STEPS):
        left = high - _GOLDEN_SECTION * (high - low)
        right = low + _GOLDEN_SECTION * (high - low)
        low, high = (low, right) if loss(left) <= loss(right) else (left, high)
    return fit_intercept((low + high) / 2)
