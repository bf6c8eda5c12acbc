"""An aggregate of valid trips used to compute the charts, outlier fences and fare line.

The summary is a frequency table, so summaries of separate batches can be merged by adding counts.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, hour, isnotnull, isnull

from meterline.columns import (
    DISTANCE,
    FARE,
    PICKUP_HOUR,
    PICKUP_TIME,
    RATE_CODE,
    TRIP_COUNT,
)
from meterline.functions.trips import (
    is_fare_in_chart_range,
    has_standard_rate,
    is_in_chart_range,
)
from meterline.functions.values import finite
from meterline.models.fare_line import TRIMMED_COLUMNS
from meterline.operators.cleaning import filter_valid_trips
from meterline.operators.demand import AVG_FARE
from meterline.operators.moments import collect_moments
from meterline.operators.order_statistics import fare_center, mean, row_count
from meterline.operators.outliers import compute_exact_fences, inside
from meterline.operators.relations import Line
from meterline.operators.tally import WEIGHT, FrequencyTable

_GROUP_KEY = (PICKUP_HOUR, RATE_CODE, DISTANCE, FARE)
_NULL_LINE = Line(None, None)

Metrics = dict[str, float | None]


@dataclass(frozen=True)
class TripSummary:
    """Trip counts by two grouping sets: (hour, fare) and (rate code, distance, fare).

    Rows from the second grouping set have a null hour.
    """

    tally: FrequencyTable

    @classmethod
    def of(cls, trips: DataFrame) -> Self:
        """Summarise the valid ``trips`` in one scan."""
        valid_df = filter_valid_trips(trips).select(
            hour(PICKUP_TIME).alias(PICKUP_HOUR),
            *(
                finite(name).cast("double").alias(name)
                for name in (RATE_CODE, DISTANCE, FARE)
            ),
        )
        grouped = valid_df.groupingSets(
            [[PICKUP_HOUR, FARE], [RATE_CODE, DISTANCE, FARE]], *_GROUP_KEY
        )
        return cls(FrequencyTable.from_counts(grouped.agg(count("*").alias(WEIGHT))))

    def plus(self, entries_df: DataFrame) -> Self:
        """Return this summary merged with another summary's frequency table entries."""
        grouped = self.tally.entries.unionByName(entries_df).groupBy(*_GROUP_KEY)
        return type(self)(
            FrequencyTable.from_counts(grouped.agg(F.sum(WEIGHT).alias(WEIGHT)))
        )

    def fares(self) -> FrequencyTable:
        """Return the frequency table of all fares."""
        return self.tally.where(isnotnull(PICKUP_HOUR)).regroup(FARE)

    def charted_fares(self) -> FrequencyTable:
        """Return the frequency table of fares up to 100 dollars."""
        return self.fares().where(is_fare_in_chart_range())

    def hourly_profile(self) -> DataFrame:
        """Return ``trip_count`` and ``avg_fare`` per ``pickup_hour`` with trips, sorted by hour."""
        grouped = self.tally.entries.where(isnotnull(PICKUP_HOUR)).groupBy(PICKUP_HOUR)
        demand_df = grouped.agg(
            row_count().alias(TRIP_COUNT), mean(FARE).alias(AVG_FARE)
        )
        return demand_df.orderBy(PICKUP_HOUR)

    def fare_center(self) -> Metrics:
        """Return ``mean_fare``, ``median_fare`` and ``mode_fare`` for fares up to 100 dollars."""
        return fare_center(self.charted_fares()).drop(TRIP_COUNT).first().asDict()

    def trend(self) -> Metrics:
        """Return ``correlation``, ``slope`` and ``intercept`` for trips in the chart range."""
        chart_counts = self.tally.where(isnull(PICKUP_HOUR) & is_in_chart_range())
        moments = collect_moments(chart_counts.entries, [DISTANCE, FARE], WEIGHT)
        line = Line.least_squares(moments, DISTANCE, FARE) or _NULL_LINE
        return {"correlation": moments.correlation(DISTANCE, FARE), **line._asdict()}

    def fare_line(self, default_rate: float | None) -> Metrics:
        """Return the modelling set's outlier fences, ``model_rows`` and least-squares line."""
        standard_counts = self.tally.where(
            isnull(PICKUP_HOUR) & has_standard_rate(default_rate)
        )
        fences = compute_exact_fences(standard_counts, TRIMMED_COLUMNS)
        moments = collect_moments(
            standard_counts.where(inside(fences)).entries, [DISTANCE, FARE], WEIGHT
        )
        line = Line.least_squares(moments, DISTANCE, FARE) or _NULL_LINE
        bound_names = ("fare_low", "fare_high", "distance_low", "distance_high")
        bounds = zip(
            bound_names,
            (bound for fence in fences for bound in fence.bounds),
            strict=True,
        )
        return {**dict(bounds), "model_rows": moments.count, **line._asdict()}
