"""Elastic-net regression and cross-validation computed from per-fold moments.

The objective matches MLlib's ``LinearRegression`` with intercept and standardisation. MLlib's
``CrossValidator`` would scan the data twice per grid point and fold; this needs one scan in total.
"""

import itertools
import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from meterline import settings
from meterline.errors import ModelError
from meterline.operators.moments import Moments

_TOLERANCE = 1e-10


class Hyperparameters(NamedTuple):
    """Regularisation strength, L1 ratio and maximum number of coordinate descent iterations."""

    reg_param: float
    elastic_net_param: float
    max_iter: int


def build_param_grid(
    max_iters: Sequence[int] = settings.MAX_ITERS,
) -> list[Hyperparameters]:
    """Return all combinations of the configured penalties and ``max_iters``, smallest first."""
    combinations = itertools.product(
        settings.REG_PARAMS, settings.ELASTIC_NET_PARAMS, max_iters
    )
    return list(itertools.starmap(Hyperparameters, combinations))


@dataclass(frozen=True)
class LinearModel:
    """Predicts ``label`` as ``intercept`` plus a weighted sum of features."""

    label: str
    coefficients: dict[str, float]
    intercept: float

    def mean_squared_error(self, rows: Moments) -> float:
        """Compute the mean squared error from a dataset's moments."""
        moments = rows.select([*self.coefficients, self.label])
        residual_weights = np.array(
            [*(-value for value in self.coefficients.values()), 1.0]
        )
        variance = max(
            0.0, residual_weights @ moments.scatter @ residual_weights / moments.count
        )
        return float(
            variance + (residual_weights @ moments.means - self.intercept) ** 2
        )

    def rmse(self, rows: Moments) -> float | None:
        """Return the root mean squared error, or None if there are no rows."""
        return math.sqrt(self.mean_squared_error(rows)) if rows.count else None

    def r2(self, rows: Moments) -> float | None:
        """Return R-squared (1 - SSE/SST, can be negative), or None if the label has no variance."""
        if not rows.varies(self.label):
            return None
        return 1 - self.mean_squared_error(rows) / rows.variance(self.label)


def fit(rows: Moments, label: str, setting: Hyperparameters) -> LinearModel:
    """Regress ``label`` on all other columns. Constant features get a coefficient of 0."""
    coefficients = {name: 0.0 for name in rows.columns if name != label}
    varying_features = [name for name in coefficients if rows.varies(name)]
    if varying_features and rows.varies(label):
        covariance = rows.select([*varying_features, label]).scatter / rows.count
        stddevs = np.sqrt(np.diag(covariance))
        correlation = covariance / np.outer(stddevs, stddevs)
        reg_strength = setting.reg_param / stddevs[-1]
        standardised_weights = _run_coordinate_descent(
            correlation[:-1, :-1],
            correlation[:-1, -1],
            l1=reg_strength * setting.elastic_net_param,
            l2=reg_strength * (1 - setting.elastic_net_param),
            sweeps=setting.max_iter,
        )
        weights = standardised_weights * stddevs[-1] / stddevs[:-1]
        coefficients |= dict(zip(varying_features, weights.tolist(), strict=True))
    mean_offset = sum(value * rows.mean(name) for name, value in coefficients.items())
    return LinearModel(label, coefficients, rows.mean(label) - mean_offset)


def _run_coordinate_descent(
    gram: np.ndarray, target: np.ndarray, l1: float, l2: float, sweeps: int
) -> np.ndarray:
    """Run coordinate descent (Friedman, Hastie and Tibshirani 2010) with a ridge warm start."""
    weights = np.linalg.lstsq(
        gram + l2 * np.eye(len(target)), target, rcond=_TOLERANCE
    )[0]
    for _ in range(sweeps):
        previous_weights = weights.copy()
        for index, row in enumerate(gram):
            unpenalised = target[index] - row @ weights + weights[index]
            weights[index] = math.copysign(
                max(abs(unpenalised) - l1, 0.0), unpenalised
            ) / (1 + l2)
        if np.abs(weights - previous_weights).max() < _TOLERANCE:
            break
    return weights


def cross_validate(
    folds: Sequence[Moments], label: str, param_grid: Sequence[Hyperparameters]
) -> dict[Hyperparameters, float | None]:
    """Return the mean k-fold validation RMSE for each hyperparameter combination.

    Scores are None when fewer than two folds have rows.
    """
    folds = [fold for fold in folds if fold.count]
    if len(folds) < 2:
        return dict.fromkeys(param_grid)
    splits = [
        (
            Moments.pool(fold.columns, (other for other in folds if other is not fold)),
            fold,
        )
        for fold in folds
    ]
    return {
        params: sum(
            fit(train, label, params).rmse(holdout) for train, holdout in splits
        )
        / len(splits)
        for params in param_grid
    }


def select_best_params(scores: dict[Hyperparameters, float | None]) -> Hyperparameters:
    """Return the hyperparameters with the lowest score, breaking ties by the smallest values."""
    return min(scores, key=lambda params: (scores[params] or 0.0, params))


def tune(
    folds: Sequence[Moments], label: str, param_grid: Sequence[Hyperparameters]
) -> tuple[Hyperparameters, LinearModel]:
    """Select hyperparameters by cross-validation and refit on all folds."""
    if not any(fold.count for fold in folds):
        raise ModelError(
            "Cannot train a fare model: no usable trips remain for training"
        )
    best_params = select_best_params(cross_validate(folds, label, param_grid))
    return best_params, fit(Moments.pool(folds[0].columns, folds), label, best_params)
