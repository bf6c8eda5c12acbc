"""Ridge regression of pickup and dropoff zone effects on fare, controlling for distance.

The model is ``fare = intercept + slope * distance + pickup effect + dropoff effect``, where only
the effects are penalised. Eliminating intercept and slope leaves one equation per zone and side:

    (trips + penalty) * effect + sum over its routes of (route trips * effect at the other end)
        - trips * sum(trips * effect) / N - miles * sum(miles * effect) / S = excess

``miles`` is the zone's sum of deviations from the mean distance, ``excess`` its sum of residuals
from the distance-only regression, N the number of trips and S the sum of squared deviations in
distance. These sums are aggregated per route in one scan, and the equations are solved by the
conjugate gradient method on the distributed route table.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, sqrt, struct

from meterline.columns import (
    DISTANCE,
    DROPOFF_ZONE,
    FARE,
    PICKUP_ZONE,
    ROUTE_KEY,
    TRIP_COUNT,
)
from meterline.models.fare_line import fit_line_or_raise
from meterline.operators.combining import broadcast_if_small, union_all
from meterline.operators.demand import ZONE_ID
from meterline.operators.moments import Moments
from meterline.sources.workspace import materialize

PENALTY_PER_TRIP = 0.001

_ZONE_COLUMN_BY_SIDE = {"pickup": PICKUP_ZONE, "dropoff": DROPOFF_ZONE}
_LEVEL_KEY = ["side", ZONE_ID]
_EFFECT_TOLERANCE = 1e-5


@dataclass(frozen=True)
class _NormalEquations:
    routes: DataFrame
    levels: DataFrame
    level_count: int
    trips: int
    spread: float
    penalty: float


def fit_zone_effects(df: DataFrame, moments: Moments) -> DataFrame:
    """Fit zone effects to ``df``, given the ``moments`` of its distance and fare columns.

    Returns ``side``, ``locationid``, ``trip_count`` and ``effect``, with the model's ``slope`` and
    ``intercept`` on every row.
    """
    line = fit_line_or_raise(moments)
    mean_distance = moments.mean(DISTANCE)
    routes, _ = materialize(
        df.groupBy(*ROUTE_KEY).agg(
            count("*").alias("trips"),
            F.sum(col(DISTANCE) - mean_distance).alias("miles"),
            F.sum(line.residual(DISTANCE, FARE)).alias("excess"),
        )
    )
    sum_cols = ("trips", "miles", "excess")
    zone_cols = [
        col(zone).cast("bigint").alias(side)
        for side, zone in _ZONE_COLUMN_BY_SIDE.items()
    ]
    levels = routes.unpivot(sum_cols, zone_cols, *_LEVEL_KEY).groupBy(*_LEVEL_KEY)
    equations = _NormalEquations(
        routes,
        *materialize(levels.agg(*(F.sum(name).alias(name) for name in sum_cols))),
        trips=moments.count,
        spread=moments.variance(DISTANCE) * moments.count,
        penalty=PENALTY_PER_TRIP * moments.count,
    )
    effects = _solve_conjugate_gradient(equations)

    [(trips_dot_effect, miles_dot_effect)] = effects.selectExpr(
        "sum(trips * effect)", "sum(miles * effect)"
    ).collect()
    slope = line.slope - miles_dot_effect / equations.spread
    intercept = (
        moments.mean(FARE) - slope * mean_distance - trips_dot_effect / equations.trips
    )
    return effects.select(
        *_LEVEL_KEY,
        col("trips").alias(TRIP_COUNT),
        "effect",
        lit(slope).alias("slope"),
        lit(intercept).alias("intercept"),
    )


def _solve_conjugate_gradient(equations: _NormalEquations) -> DataFrame:
    """Solve by Jacobi-preconditioned conjugate gradient. ``excess`` holds the residual.

    Uses the Chronopoulos and Gear (1989) variant, with one join and one reduction per iteration.
    All eigenvalues are at least the penalty, so the residual bounds the error of every effect. They
    are at most 2,001 times the penalty, so the iteration count does not grow with trips or zones.
    """
    trips, miles, residual, precond_residual = map(
        col, ("trips", "miles", "excess", "guess")
    )
    precond_update = {"guess": residual / (trips + equations.penalty)}
    zeros = dict.fromkeys(("effect", "direction", "response"), lit(0.0))
    state = equations.levels.withColumns(zeros | precond_update)
    prev_gamma = float("inf")
    alpha = 1.0
    while True:
        # Materialize each iteration to truncate lineage, so executor loss costs at most one step.
        state, _ = materialize(_with_off_diagonal_product(equations, state))
        [(residual_norm, gamma, off_diagonal_dot, trips_dot, miles_dot)] = state.agg(
            sqrt(F.sum(residual * residual)),
            *(
                F.sum(precond_residual * vector)
                for vector in (residual, col("pull"), trips, miles)
            ),
        ).collect()
        if not residual_norm > _EFFECT_TOLERANCE * equations.penalty:
            return state
        intercept_term = trips_dot / equations.trips
        slope_term = miles_dot / equations.spread
        curvature = (
            gamma
            + off_diagonal_dot
            - trips_dot * intercept_term
            - miles_dot * slope_term
        )
        beta, prev_gamma = gamma / prev_gamma, gamma
        alpha = gamma / (curvature - beta * gamma / alpha)
        direction = precond_residual + col("direction") * beta
        precond_matvec = (
            residual + col("pull") - trips * intercept_term - miles * slope_term
        )
        direction_matvec = precond_matvec + col("response") * beta
        updates = {
            "direction": direction,
            "response": direction_matvec,
            "effect": col("effect") + direction * alpha,
            "excess": residual - direction_matvec * alpha,
        }
        state = state.withColumns(updates).withColumns(precond_update).drop("pull")


def _with_off_diagonal_product(
    equations: _NormalEquations, state: DataFrame
) -> DataFrame:
    """Add ``pull``: trip count times the opposite zone's ``guess``, summed over a zone's routes."""
    endpoints = [
        struct(lit(side).alias("side"), col(zone).cast("bigint").alias(ZONE_ID))
        for side, zone in _ZONE_COLUMN_BY_SIDE.items()
    ]
    edges = [
        struct(src.alias("own"), dst.alias("far"))
        for src, dst in (endpoints, endpoints[::-1])
    ]
    precond_residuals = state.select(struct(_LEVEL_KEY).alias("far"), "guess")
    products = (
        equations.routes.select("trips", inline(array(edges)))
        .join(broadcast_if_small(precond_residuals, equations.level_count), "far")
        .select("own.*", (col("trips") * col("guess")).alias("pull"))
    )
    combined = union_all([state, products])
    sums = (F.sum(name).alias(name) for name in combined.drop(*_LEVEL_KEY).columns)
    return combined.groupBy(_LEVEL_KEY).agg(*sums)
