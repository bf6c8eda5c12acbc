"""A fare model for all tariffs: each rate code has its own base, per-mile and per-minute charge.

This mirrors how a meter computes a fare. A flat tariff is the case where both rates are zero.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, greatest, least, lit

from meterline import settings
from meterline.columns import (
    DISTANCE,
    DURATION,
    FARE,
    PREDICTION,
    RATE_CODE,
    TRIP_COUNT,
)
from meterline.errors import ModelError
from meterline.functions.times import duration_minutes
from meterline.functions.trips import has_plausible_duration
from meterline.functions.values import finite
from meterline.operators.cleaning import filter_chart_range
from meterline.operators.combining import broadcast_if_small, join_null_safe
from meterline.sources.workspace import materialize

CHARGES = ("base_fare", "per_mile", "per_minute")

# Pseudo-count of trips from the pooled distribution added to each tariff. This prior resolves
# underdetermined fits, and its influence shrinks as the tariff's own trip count grows.
POOLED_TRIPS = 0.1

# Added to the distance and duration variances to keep constant or collinear features solvable.
_RIDGE = 1e-4

_VARIABLES = {"d": DISTANCE, "t": DURATION, "f": FARE}
_SUM_COLUMNS = ("d", "t", "f", "dd", "dt", "tt", "df", "tf")


def prepare_tariff_rows(trips: DataFrame) -> DataFrame:
    """Return trips in the chart range with plausible durations; missing rate codes become null."""
    valid_df = filter_chart_range(trips).where(has_plausible_duration())
    return valid_df.withColumns(
        {DURATION: duration_minutes(), RATE_CODE: finite(RATE_CODE).cast("double")}
    )


def _with_charges(sums_df: DataFrame) -> DataFrame:
    """Add charge columns by solving each row's two-feature least-squares problem from its sums."""
    means = {name: col(name) / col(TRIP_COUNT) for name in _SUM_COLUMNS}
    var_d, cov_dt, var_t, cov_df, cov_tf = (
        means[name] - means[name[0]] * means[name[1]] for name in _SUM_COLUMNS[3:]
    )
    var_d, var_t = var_d + _RIDGE, var_t + _RIDGE
    determinant = var_d * var_t - cov_dt * cov_dt
    rates_df = sums_df.withColumns(
        {
            "per_mile": (cov_df * var_t - cov_tf * cov_dt) / determinant,
            "per_minute": (cov_tf * var_d - cov_df * cov_dt) / determinant,
        }
    )
    base_fare = (
        means["f"] - col("per_mile") * means["d"] - col("per_minute") * means["t"]
    )
    return rates_df.withColumn("base_fare", base_fare)


@dataclass(frozen=True)
class TariffModel:
    """A table of charges by rate code, with pooled charges as a fallback for unseen codes."""

    tariffs: DataFrame
    size: int
    pooled: Row

    @classmethod
    def fit(cls, trips: DataFrame) -> Self:
        """Fit on ``prepare_tariff_rows`` output in one scan. Null codes form their own tariff."""
        products = {
            name: " * ".join(_VARIABLES[symbol] for symbol in name)
            for name in _SUM_COLUMNS
        }
        sums_df, size = materialize(
            trips.groupBy(RATE_CODE).agg(
                count("*").alias(TRIP_COUNT),
                *(
                    expr(f"sum({product}) AS {name}")
                    for name, product in products.items()
                ),
            )
        )
        if not size:
            raise ModelError(
                "Cannot train a fare model: no usable trips remain for training"
            )
        totals_df = sums_df.agg(
            *(F.sum(name).alias(name) for name in (TRIP_COUNT, *_SUM_COLUMNS))
        )
        [pooled] = _with_charges(totals_df).collect()
        prior_weight = POOLED_TRIPS / pooled[TRIP_COUNT]
        smoothed_sums = {
            name: col(name) + prior_weight * pooled[name]
            for name in (TRIP_COUNT, *_SUM_COLUMNS)
        }
        tariffs_df = _with_charges(sums_df.withColumns(smoothed_sums))
        return cls(tariffs_df.select(RATE_CODE, *CHARGES), size, pooled)

    def score(self, trips: DataFrame) -> DataFrame:
        """Add ``prediction`` to ``prepare_tariff_rows`` output, clipped to the chart fare range."""
        charges_df = broadcast_if_small(self.tariffs, self.size)
        joined_df = join_null_safe(trips, charges_df, [RATE_CODE], "left")
        return joined_df.withColumn(PREDICTION, self._prediction()).drop(*CHARGES)

    def _prediction(self) -> Column:
        base_fare, per_mile, per_minute = (
            coalesce(name, lit(self.pooled[name])) for name in CHARGES
        )
        fare = base_fare + per_mile * col(DISTANCE) + per_minute * col(DURATION)
        return least(greatest(fare, lit(0.0)), lit(settings.CHART_FARE_LIMIT))
