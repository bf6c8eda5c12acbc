"""Forward feature selection for least-squares regression, using a single set of moments."""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from meterline.operators.moments import Moments

# Treat a column as fully explained when its residual variance is below this fraction of the total.
_COLLINEARITY_TOLERANCE = 1e-11
_TIE_TOLERANCE = 1e-12


class SelectionStep(NamedTuple):
    """A selected feature and the fit metrics after adding it."""

    feature: str
    rmse: float
    r2: float | None


def forward_selection(moments: Moments, label: str) -> Iterator[SelectionStep]:
    """Greedily add all features in order of error reduction, breaking ties by name.

    Each selected feature is partialled out of the covariance matrix, so no step rescans the trips.
    A constant or redundant feature leaves the error unchanged.
    """
    if not moments.count:
        return
    candidates = sorted(name for name in moments.columns if name != label)
    feature_index = {name: index for index, name in enumerate(candidates)}
    residual_cov = moments.select([*candidates, label]).scatter / moments.count
    variances = np.diag(residual_cov).copy()

    def partial_out(covariance: np.ndarray, index: int) -> np.ndarray:
        pivot_row = covariance[index]
        if pivot_row[index] <= _COLLINEARITY_TOLERANCE * variances[index]:
            return covariance
        return covariance - np.outer(pivot_row, pivot_row / pivot_row[index])

    def rmse(covariance: np.ndarray) -> float:
        mse = covariance[-1, -1]
        return 0.0 if mse <= _COLLINEARITY_TOLERANCE * variances[-1] else math.sqrt(mse)

    while candidates:
        candidate_covs = {
            name: partial_out(residual_cov, feature_index[name]) for name in candidates
        }
        best_rmse = min(map(rmse, candidate_covs.values()))
        feature = next(
            name
            for name in candidates
            if rmse(candidate_covs[name]) <= best_rmse * (1 + _TIE_TOLERANCE)
        )
        candidates.remove(feature)
        residual_cov = candidate_covs[feature]
        error = rmse(residual_cov)
        r2 = float(1 - error**2 / variances[-1]) if moments.varies(label) else None
        yield SelectionStep(feature, error, r2)
