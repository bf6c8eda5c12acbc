"""Audit jobs for records that distort the analysis: double billing and incorrect meter units."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from meterline import settings
from meterline.columns import (
    DISTANCE,
    FARE,
    PICKUP_DATE,
    PICKUP_TIME,
    RECEIVED_AT,
    TRIP_COUNT,
    TRIP_ID,
    VENDOR,
    VERSION_KEY,
)
from meterline.errors import OutputError
from meterline.functions.times import date_of
from meterline.functions.trips import is_fare_in_chart_range
from meterline.models.fare_line import MODEL_INPUT_COLUMNS, FareLineModel, ModellingSet
from meterline.models.summary import TripSummary
from meterline.operators import charts
from meterline.operators.billing import BilledTrips
from meterline.operators.cleaning import (
    get_default_rate_code,
    filter_standard_rate_trips,
)
from meterline.operators.combining import latest_per_key
from meterline.operators.order_statistics import ROWS, compute_central_tendency
from meterline.operators.tally import WEIGHT, FrequencyTable
from meterline.session import run_concurrently
from meterline.sources.frames import create_small_df
from meterline.sources.tables import TRIP_FEED, read_table, read_trips
from meterline.sources.workspace import resolve_output_folder

KILOMETRES_PER_MILE = 1.609344
MIN_FAULT_TRIPS = 10


def net_trips(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Resolve duplicates, refunds and rebills, and measure their effect on charts and regressions.

    One billed record per trip, and every other record with its exclusion reason, are written to
    ``net_trips`` as a ``BilledTrips``; the job fails unless their row counts add up to the input.
    Returns each metric for all valid records (gross) and for the billed ones (net).
    """
    trips = read_trips(spark, source, (TRIP_ID, *MODEL_INPUT_COLUMNS))
    billing = BilledTrips(spark, f"{resolve_output_folder(spark, output)}/net_trips")
    _, gross_summary, default_rate, input_count = run_concurrently(
        spark,
        lambda: billing.resolve(trips),
        lambda: TripSummary.of(trips),
        lambda: get_default_rate_code(trips),
        trips.count,
    )
    billed = billing.billed()
    unbilled = billing.unbilled()
    output_count = billed.select().union(unbilled.select()).count()
    if input_count != output_count:
        raise OutputError(
            f"Read {input_count} records but stored {output_count} as billed or unbilled"
        )
    gross_metrics, net_metrics = run_concurrently(
        spark,
        lambda: _compute_metrics(gross_summary, gross_summary.fares(), default_rate),
        lambda: _compute_metrics(
            TripSummary.of(billed), gross_summary.fares(), default_rate
        ),
    )
    rows = [(*key, value, net_metrics[key]) for key, value in gross_metrics.items()]
    schema = "measure string, bucket int, gross_value double, net_value double"
    return create_small_df(spark, rows, schema)


def _compute_metrics(
    side: TripSummary, gross_fares: FrequencyTable, default_rate: float | None
) -> dict[tuple[str, int], float | None]:
    """Compute the metrics of the gross or net summary, keyed by measure and bucket."""
    metrics = {}
    hourly_stats = {hour: stats for hour, *stats in side.hourly_profile().collect()}
    for hour in range(24):
        metrics["hour_trips", hour], metrics["hour_fare", hour] = hourly_stats.get(
            hour, (0, None)
        )

    # Include the gross fares with zero weight so that gross and net histograms share bin edges.
    zero_weight_fares = gross_fares.entries.withColumn(WEIGHT, lit(0))
    fares = FrequencyTable(
        side.fares().entries.unionByName(zero_weight_fares), 2 * gross_fares.size
    )
    fares_in_range = fares.where(is_fare_in_chart_range())
    for name, frequencies in (
        ("fare_histogram", fares),
        ("fare_histogram_0_100", fares_in_range),
    ):
        counts = dict(
            charts.fare_distribution(frequencies).select("bin", TRIP_COUNT).collect()
        )
        metrics |= {
            (name, bin_index): counts.get(bin_index, 0)
            for bin_index in range(settings.HISTOGRAM_BINS)
        }

    regression = side.fare_line(default_rate)
    scalar_metrics = side.fare_center() | side.trend()
    scalar_metrics |= {
        f"model_{name}": regression[name] for name in ("slope", "intercept")
    }
    return metrics | {(name, 0): value for name, value in scalar_metrics.items()}


def meter_unit_faults(spark: SparkSession, source: str) -> DataFrame:
    """Flag the vendors and days whose distances fit the fare model far better as kilometres.

    The feed is deduplicated to the latest version of each trip. A day is flagged if it has at least
    ten trips and treating their distances as kilometres more than halves the median absolute error.
    """
    required_columns = (*VERSION_KEY, VENDOR, *MODEL_INPUT_COLUMNS)
    feed = read_table(spark, source, TRIP_FEED, required_columns).select(
        *required_columns
    )
    model = FareLineModel.fit(
        ModellingSet.of(read_trips(spark, source, MODEL_INPUT_COLUMNS))
    )
    trips = filter_standard_rate_trips(
        latest_per_key(feed, [TRIP_ID], [RECEIVED_AT]), model.default_rate
    )
    distances = {
        "error_as_miles": DISTANCE,
        "error_as_km": col(DISTANCE) / KILOMETRES_PER_MILE,
    }
    group_key = [VENDOR, PICKUP_DATE]
    errors = trips.select(
        VENDOR,
        date_of(PICKUP_TIME).alias(PICKUP_DATE),
        *(
            F.abs(model.line.residual(miles, FARE)).alias(name)
            for name, miles in distances.items()
        ),
    ).unpivot(group_key, None, "reading", "error")
    medians = compute_central_tendency(
        FrequencyTable.of(errors, *errors.columns), "error", [*group_key, "reading"]
    )
    daily_errors = medians.groupBy(group_key).agg(
        F.max(ROWS).alias(TRIP_COUNT),
        *(
            F.max(when(col("reading") == name, col("median"))).alias(name)
            for name in distances
        ),
    )
    is_error_halved = col("error_as_km") < col("error_as_miles") / 2
    return daily_errors.withColumn(
        "is_km", (col(TRIP_COUNT) >= MIN_FAULT_TRIPS) & is_error_halved
    )
