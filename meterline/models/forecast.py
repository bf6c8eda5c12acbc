"""Forecast hourly pickups per zone as a citywide trend times zone and seasonality factors.

Most zones have few trips per hour, so their own history is mostly noise. Factors are therefore
fitted from coarse to fine, each shrunk towards 1 according to how much of its variance is noise.
"""

from dataclasses import dataclass
from datetime import date
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    explode,
    expr,
    floor,
    lit,
    pmod,
    sequence,
    try_divide,
    zeroifnull,
)

from meterline.columns import PICKUP_TIME, PICKUP_ZONE, TRIP_COUNT
from meterline.functions.times import hour_number
from meterline.operators.combining import broadcast_if_small
from meterline.operators.demand import ZONE_ID
from meterline.sources.workspace import MaterializedResult, materialize

HOUR = "hour"
HISTORY_DAYS = 84
BASELINE_WEEKS = 4

_HOURS_PER_WEEK = 7 * 24
_HOUR_OF_WEEK = "hour_of_week"
_FACTOR_KEYS = (
    (ZONE_ID,),
    ("hour_of_day",),
    ("day_of_week",),
    ("is_weekend", "hour_of_day"),
    (_HOUR_OF_WEEK,),
    (ZONE_ID, "part_of_day"),
    (ZONE_ID, "hour_of_day"),
    (ZONE_ID, "day_of_week"),
    (ZONE_ID, "is_weekend", "hour_of_day"),
    (ZONE_ID, _HOUR_OF_WEEK),
)

# Prior standard deviation of the daily growth rate; larger estimates require strong evidence.
_TYPICAL_DAILY_GROWTH = 0.003


def count_hourly_pickups(trips: DataFrame) -> DataFrame:
    """Return ``trip_count`` for each zone and epoch ``hour`` that has pickups."""
    group_keys = col(PICKUP_ZONE).cast("bigint").alias(ZONE_ID), hour_number(
        PICKUP_TIME
    ).alias(HOUR)
    return materialize(
        trips.groupBy(*group_keys).agg(F.count("*").alias(TRIP_COUNT))
    ).rows


def first_hour_of(day: date) -> int:
    """Return the epoch ``hour`` at the start of ``day``."""
    return (day - date(1970, 1, 1)).days * 24


def _epoch_day() -> Column:
    return floor(col(HOUR) / 24)


def _slot() -> Column:
    return pmod(HOUR, lit(_HOURS_PER_WEEK)).alias(_HOUR_OF_WEEK)


def _drop_anomalous_days(daily_totals: dict[int, int]) -> dict[int, int]:
    """Zero-fill the observed date range, then drop abnormally low days (storms, data gaps)."""
    if not daily_totals:
        return {}
    counts = list(daily_totals.values())
    weighted_median = np.quantile(counts, 0.5, weights=counts, method="inverted_cdf")
    min_count = 0.6 * weighted_median - 2 * np.sqrt(weighted_median)
    filled_totals = {
        day: daily_totals.get(day, 0)
        for day in range(min(daily_totals), max(daily_totals) + 1)
    }
    return {day: count for day, count in filled_totals.items() if count >= min_count}


def _estimate_daily_growth(daily_totals: dict[int, int]) -> float:
    """Estimate the slope of the log daily totals, controlling for day of week."""
    covariance = 0.0
    variance = _TYPICAL_DAILY_GROWTH**-2
    for weekday in {day % 7 for day in daily_totals}:
        days, counts = np.array(
            [item for item in daily_totals.items() if item[0] % 7 == weekday]
        ).T
        offsets = days - days.mean()
        covariance += offsets @ counts
        variance += offsets @ offsets * counts.mean()
    return float(covariance / variance)


def _with_factor(grid_df: DataFrame, group_keys: tuple[str, ...]) -> DataFrame:
    """Scale each group's ``rate`` by its observed-to-expected trip ratio, shrunk towards 1.

    The prior variance is estimated from the groups' squared errors in excess of Poisson noise.
    """
    observed = col("observed")
    expected = col("expected")
    groups_df, size = materialize(
        grid_df.groupBy(*group_keys).agg(
            F.sum(TRIP_COUNT).alias("observed"),
            F.sum(col("rate") * col("exposure")).alias("expected"),
        )
    )
    overdispersion = try_divide(
        F.sum((observed - expected) ** 2 - observed), F.sum(expected**2)
    )
    prior_variance = max(groups_df.agg(overdispersion).first()[0] or 0.0, 0.0)
    factor = ((observed * prior_variance + 1) / (expected * prior_variance + 1)).alias(
        "factor"
    )
    joined_df = grid_df.join(
        broadcast_if_small(groups_df.select(*group_keys, factor), size),
        list(group_keys),
    )
    return materialize(
        joined_df.withColumn("rate", expr("rate * factor")).drop("factor")
    ).rows


@dataclass(frozen=True)
class DemandForecast:
    """Pickup rates by zone and hour of week as of the ``start`` hour, with a daily growth rate."""

    rates: MaterializedResult
    start: int
    growth: float

    @classmethod
    def fit(cls, pickups_df: DataFrame, zones_df: DataFrame, start_hour: int) -> Self:
        """Fit on ``count_hourly_pickups`` output for the twelve weeks before ``start_hour``."""
        history_df = pickups_df.where(
            col(HOUR).between(start_hour - 24 * HISTORY_DAYS, start_hour - 1)
        )
        daily_totals = _drop_anomalous_days(
            dict(history_df.groupBy(_epoch_day()).sum(TRIP_COUNT).collect())
        )
        growth = _estimate_daily_growth(daily_totals)
        exposures = np.zeros(7)
        for day in daily_totals:
            exposures[day % 7] += np.exp(growth * (day - start_hour / 24))

        grouped_history = history_df.where(
            _epoch_day().isin(list(daily_totals))
        ).groupBy(ZONE_ID, _slot())
        hours_of_week = explode(sequence(lit(0), lit(_HOURS_PER_WEEK - 1))).alias(
            _HOUR_OF_WEEK
        )
        # The Unix epoch starts on a Thursday, so days 2 and 3 are the weekend.
        grid_df, size = materialize(
            zones_df.select(ZONE_ID, hours_of_week)
            .join(
                grouped_history.agg(F.sum(TRIP_COUNT).alias(TRIP_COUNT)),
                [ZONE_ID, _HOUR_OF_WEEK],
                "left",
            )
            .fillna({TRIP_COUNT: 0})
            .selectExpr(
                "*",
                f"{_HOUR_OF_WEEK} % 24 AS hour_of_day",
                f"int({_HOUR_OF_WEEK} DIV 24) AS day_of_week",
            )
            .selectExpr(
                "*",
                "hour_of_day DIV 4 AS part_of_day",
                "day_of_week IN (2, 3) is_weekend",
            )
            .withColumn("exposure", lit(exposures.tolist())[col("day_of_week")])
        )
        [(base_rate,)] = grid_df.agg(
            try_divide(F.sum(TRIP_COUNT), F.sum("exposure"))
        ).collect()
        grid_df = grid_df.withColumn("rate", lit(base_rate or 0.0))
        for group_keys in _FACTOR_KEYS:
            grid_df = _with_factor(grid_df, group_keys)
        return cls(
            MaterializedResult(grid_df.select(ZONE_ID, _HOUR_OF_WEEK, "rate"), size),
            start_hour,
            growth,
        )

    def predict(self, hours_df: DataFrame) -> DataFrame:
        """Add a ``forecast`` column for each zone and ``hour``."""
        joined_df = hours_df.select("*", _slot()).join(
            broadcast_if_small(*self.rates), [ZONE_ID, _HOUR_OF_WEEK]
        )
        forecast = col("rate") * exp((_epoch_day() - self.start / 24) * self.growth)
        return joined_df.select(*hours_df.columns, forecast.alias("forecast"))


def with_baseline(
    hours_df: DataFrame, pickups_df: DataFrame, start_hour: int
) -> DataFrame:
    """Add ``baseline``: the zone's hour-of-week mean over the weeks before ``start_hour``."""
    recent_df = pickups_df.where(
        col(HOUR).between(start_hour - BASELINE_WEEKS * _HOURS_PER_WEEK, start_hour - 1)
    )
    means_df = recent_df.groupBy(ZONE_ID, _slot()).agg(
        (F.sum(TRIP_COUNT) / BASELINE_WEEKS).alias("mean")
    )
    joined_df = hours_df.select("*", _slot()).join(
        means_df, [ZONE_ID, _HOUR_OF_WEEK], "left"
    )
    return joined_df.select(*hours_df.columns, zeroifnull("mean").alias("baseline"))
