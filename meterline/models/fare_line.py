"""The modelling set and the least-squares fare line used by scoring and monitoring jobs."""

from dataclasses import asdict, dataclass
from typing import Any, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when

from meterline.columns import (
    DISTANCE,
    FARE,
    PREDICTION,
    RATE_CODE,
    REQUIRED_COLUMNS,
    RESIDUAL,
)
from meterline.errors import ModelError
from meterline.functions.trips import has_standard_rate, is_valid
from meterline.functions.values import finite
from meterline.operators.cleaning import filter_standard_rate_trips
from meterline.operators.moments import Moments, collect_moments
from meterline.operators.order_statistics import compute_mode
from meterline.operators.outliers import Fence, compute_exact_fences, inside
from meterline.operators.relations import Line
from meterline.operators.tally import WEIGHT, FrequencyTable
from meterline.sources.files import Journal

MODEL_INPUT_COLUMNS = (*REQUIRED_COLUMNS, RATE_CODE)

# Outliers are trimmed in this order, so the distance fences ignore trips with outlying fares.
TRIMMED_COLUMNS = (FARE, DISTANCE)


@dataclass(frozen=True)
class StandardRateSet:
    """Valid, standard-rate trips and a frequency table of their fares and distances.

    Missing rate codes are treated as ``default_rate``.
    """

    rows: DataFrame
    tally: FrequencyTable
    default_rate: float | None = None

    @classmethod
    def of(cls, trips: DataFrame, *extra_cols: str) -> Self:
        """Build the set from raw trips, using the most frequent rate code as the default.

        The mode is known only after counting all trips. To avoid a second scan, all trips are
        grouped by rate code, and potential standard-rate trips are also grouped by their values.
        """
        rate_code = finite(RATE_CODE)
        is_candidate = is_valid() & (has_standard_rate() | rate_code.isNull())
        value_cols = [
            when(is_candidate, col(name)).alias(name)
            for name in (*TRIMMED_COLUMNS, *extra_cols)
        ]
        freq_table = FrequencyTable.of(trips, rate_code.alias(RATE_CODE), *value_cols)
        default_rate = compute_mode(freq_table, RATE_CODE)
        standard_counts = freq_table.where(
            isnotnull(FARE) & has_standard_rate(default_rate)
        )
        return cls(
            filter_standard_rate_trips(trips, default_rate),
            standard_counts,
            default_rate,
        )


@dataclass(frozen=True)
class ModellingSet:
    """Standard-rate trips inside the fare and distance outlier fences.

    Trimming uses the fare itself, so errors measured on this set describe typical trips and are
    lower than errors on all trips.
    """

    rows: DataFrame
    tally: FrequencyTable
    default_rate: float | None
    fences: list[Fence]

    @classmethod
    def of(cls, trips: DataFrame, *extra_cols: str) -> Self:
        """Build from raw trips in one scan. ``tally`` holds fare, distance and ``extra_cols``."""
        return cls.trimming(StandardRateSet.of(trips, *extra_cols))

    @classmethod
    def trimming(cls, standard_set: StandardRateSet) -> Self:
        """Remove outliers from ``standard_set``."""
        return cls.inside(
            standard_set, compute_exact_fences(standard_set.tally, TRIMMED_COLUMNS)
        )

    @classmethod
    def inside(cls, standard_set: StandardRateSet, fences: list[Fence]) -> Self:
        """Filter ``standard_set`` to the trips inside ``fences``."""
        inliers_df = standard_set.rows.where(inside(fences))
        freq_table = standard_set.tally.where(inside(fences))
        return cls(inliers_df, freq_table, standard_set.default_rate, fences)

    def moments(self) -> Moments:
        """Compute the moments of distance and fare."""
        return collect_moments(self.tally.entries, [DISTANCE, FARE], WEIGHT)


def fit_line_or_raise(moments: Moments) -> Line:
    """Fit the least-squares line of fare on distance, raising ``ModelError`` if it is undefined."""
    line = Line.least_squares(moments, DISTANCE, FARE)
    if line is None:
        raise ModelError(
            "Cannot fit a fare line: the standard-rate trips inside the outlier fences "
            "have fewer than two distinct distances"
        )
    return line


@dataclass(frozen=True)
class FareLineModel:
    """A regression of fare on distance, with the fences and default rate to filter new trips."""

    line: Line
    fare_fence: Fence
    distance_fence: Fence
    default_rate: float | None

    @classmethod
    def fit(cls, modelling_set: ModellingSet) -> Self:
        """Fit to the whole modelling set by least squares."""
        line = fit_line_or_raise(modelling_set.moments())
        return cls(line, *modelling_set.fences, modelling_set.default_rate)

    def is_inside_fences(self) -> Column:
        """Return a predicate that is true if fare and distance are inside the training fences."""
        return inside([self.fare_fence, self.distance_fence])

    def score(self, trips: DataFrame) -> DataFrame:
        """Return valid, standard-rate ``trips`` with ``prediction`` and ``residual`` columns."""
        return filter_standard_rate_trips(trips, self.default_rate).withColumns(
            {
                PREDICTION: self.line.at(DISTANCE),
                RESIDUAL: self.line.residual(DISTANCE, FARE),
            }
        )

    def score_fenced(self, trips: DataFrame) -> DataFrame:
        """Apply ``score`` and keep only the trips inside the outlier fences."""
        return self.score(trips).where(self.is_inside_fences())

    def to_dict(self) -> dict[str, Any]:
        """Serialise the model to a dictionary."""
        return asdict(self) | {"line": self.line._asdict()}

    @classmethod
    def from_dict(cls, model_dict: dict[str, Any]) -> Self:
        """Deserialise a model from the output of ``to_dict``."""
        fences = Fence(**model_dict["fare_fence"]), Fence(
            **model_dict["distance_fence"]
        )
        return cls(Line(**model_dict["line"]), *fences, model_dict["default_rate"])

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model to ``model_dir``, superseding any previously saved model."""
        Journal(spark, model_dir).append(self.to_dict())

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Self | None:
        """Load the latest model from ``model_dir``, or return None if there is none."""
        model_dict = Journal(spark, model_dir).latest()
        return None if model_dict is None else cls.from_dict(model_dict)
