"""A tuned linear fare model on distance, duration, passengers, hour and weekday."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, least, lit

from meterline.columns import (
    DISTANCE,
    DURATION,
    FARE,
    PASSENGERS,
    PICKUP_HOUR,
    PICKUP_WEEKDAY,
)
from meterline.functions.draws import fold
from meterline.functions.trips import has_plausible_duration, has_standard_rate
from meterline.models.elastic_net import (
    LinearModel,
    Hyperparameters,
    tune,
    build_param_grid,
)
from meterline.operators.cleaning import filter_chart_range, with_time_features
from meterline.operators.imputation import FillValues
from meterline.operators.moments import Moments, collect_moments_by_group

NUMERIC_FEATURES = (DISTANCE, DURATION, PASSENGERS)
CATEGORICAL_FEATURES = {PICKUP_HOUR: range(24), PICKUP_WEEKDAY: range(1, 8)}

_MAX_ITERATIONS = 500


def prepare_feature_rows(trips: DataFrame, fill_values: FillValues) -> DataFrame:
    """Build non-null features for standard-rate trips in the chart range with plausible durations.

    Missing rate codes and passenger counts are imputed from ``fill_values``. If passenger counts
    are still null, they are all set to 0, so the feature has no effect.
    """
    imputed_df = fill_values.fill(
        filter_chart_range(trips).where(has_plausible_duration())
    )
    return with_time_features(imputed_df.where(has_standard_rate())).fillna(
        {PASSENGERS: 0}
    )


def _indicator_name(category: str, level: int) -> str:
    return f"{category}={level}"


@dataclass(frozen=True)
class MultiFeatureModel:
    """The selected hyperparameters, fitted model and passenger count range seen in training."""

    setting: Hyperparameters
    model: LinearModel
    passenger_range: tuple[float, float]

    @classmethod
    def tune(cls, features_df: DataFrame, key_cols: Sequence[str]) -> Self:
        """Cross-validate the penalties on ``prepare_feature_rows`` output and refit with the best.

        Folds are assigned by ``key_cols``. Rather than one-hot encoding each row, Spark aggregates
        moments by fold, hour and weekday (at most 504 groups), and every indicator is constant
        within a group. Each category's most frequent level is the reference and has no indicator.
        """
        folds_df = features_df.withColumn("_fold", fold(key_cols))
        moments_by_group = collect_moments_by_group(
            folds_df, [*NUMERIC_FEATURES, FARE], ["_fold", *CATEGORICAL_FEATURES]
        )

        trips_by_level = {category: Counter() for category in CATEGORICAL_FEATURES}
        for (_, *levels), moments in sorted(moments_by_group.items()):
            for category, level in zip(CATEGORICAL_FEATURES, levels, strict=True):
                trips_by_level[category][level] += moments.count
        indicators = [
            (category, level)
            for category, trip_counts in trips_by_level.items()
            for level, _ in sorted(trip_counts.most_common()[1:])
        ]

        moments_by_fold: dict[int, list[Moments]] = {}
        for (fold_id, *levels), moments in sorted(moments_by_group.items()):
            active_levels = set(zip(CATEGORICAL_FEATURES, levels, strict=True))
            constants = {
                _indicator_name(*pair): float(pair in active_levels)
                for pair in indicators
            }
            moments_by_fold.setdefault(fold_id, []).append(
                moments.with_constants(constants)
            )
        folds = [
            Moments.pool(groups[0].columns, groups)
            for groups in moments_by_fold.values()
        ]
        best_params, model = tune(folds, FARE, build_param_grid([_MAX_ITERATIONS]))
        return cls(
            best_params, model, Moments.pool([PASSENGERS], folds).range(PASSENGERS)
        )

    def prediction(self) -> Column:
        """Return the predicted fare expression for ``prepare_feature_rows`` output.

        Passenger counts are entered manually and unbounded, so they are clipped to the training
        range.
        """
        weights = self.model.coefficients
        min_passengers, max_passengers = map(lit, self.passenger_range)
        values = {name: col(name) for name in NUMERIC_FEATURES}
        values[PASSENGERS] = least(
            greatest(values[PASSENGERS], min_passengers), max_passengers
        )
        terms = [value * weights[name] for name, value in values.items()]
        for category, levels in CATEGORICAL_FEATURES.items():
            effects = [
                weights.get(_indicator_name(category, level), 0.0) for level in levels
            ]
            terms.append(lit(effects)[col(category) - levels.start])
        return sum(terms, lit(self.model.intercept))
