"""Scoring and evaluation of the linear fare model on unseen data.

The model is a least-squares fit to the modelling set of the raw trips. Jobs that need it raise
``ModelError`` if that set has fewer than two distinct distances.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    floor,
    inline,
    isnotnull,
    lit,
    sqrt,
    struct,
    trunc,
    var_pop,
    when,
)

from meterline import settings
from meterline.columns import (
    DISTANCE,
    ESTIMATOR,
    FARE,
    PICKUP_DATE,
    PICKUP_HOUR,
    PICKUP_TIME,
    PICKUP_WEEKDAY,
    PICKUP_ZONE,
    PLANNED_DISTANCE,
    PREDICTION,
    QUOTE_ID,
    QUOTED_FARE,
    RECEIVED_AT,
    REQUIRED_COLUMNS,
    RESIDUAL,
    TRIP_COUNT,
    TRIP_ID,
)
from meterline.errors import ModelError
from meterline.functions import lines
from meterline.functions.accuracy import regression_metrics, pooled_regression_metrics
from meterline.functions.times import date_of
from meterline.functions.trips import (
    is_fare_in_chart_range,
    is_in_chart_range,
    is_valid,
)
from meterline.functions.values import is_finite, is_positive
from meterline.models.fare_line import MODEL_INPUT_COLUMNS, FareLineModel, ModellingSet
from meterline.operators.cleaning import (
    get_default_rate_code,
    filter_standard_rate_trips,
    with_time_features,
)
from meterline.operators.combining import (
    broadcast_if_small,
    latest_per_key,
    top_per_group,
    union_labelled,
)
from meterline.operators.distributions import density
from meterline.operators.order_statistics import ROWS, compute_quantiles
from meterline.operators.relations import accumulate_line_moments
from meterline.operators.tally import FrequencyTable
from meterline.sources.frames import create_small_df
from meterline.sources.stored_table import write_table
from meterline.sources.tables import (
    FARE_QUOTES,
    LATER_TRIPS,
    TRIP_FEED,
    read_table,
    read_trips,
)
from meterline.sources.workspace import materialize, resolve_output_folder

SEGMENTS = (PICKUP_HOUR, PICKUP_WEEKDAY, PICKUP_ZONE)
WORST_PER_DAY = 10
MIN_BACKTEST_HISTORY = 100
INTERVAL_ENDS = {"low_offset": Fraction(1, 20), "high_offset": Fraction(19, 20)}


def _fit_fare_line(spark: SparkSession, source: str) -> FareLineModel:
    return FareLineModel.fit(
        ModellingSet.of(read_trips(spark, source, MODEL_INPUT_COLUMNS))
    )


def score_fare_requests(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Predict a fare for every ride request from its planned distance.

    The model is saved as ``fare_line`` and reloaded for scoring, and the result is written to
    ``scored_requests``. ``in_range`` flags distances within the model's training range.
    """
    quotes = read_table(spark, source, FARE_QUOTES, (QUOTE_ID, PLANNED_DISTANCE))
    folder = resolve_output_folder(spark, output)
    _fit_fare_line(spark, source).save(spark, f"{folder}/fare_line")

    model = FareLineModel.load(spark, f"{folder}/fare_line")
    has_valid_distance = is_positive(PLANNED_DISTANCE)
    score_columns = {
        PREDICTION: when(has_valid_distance, model.line.at(PLANNED_DISTANCE)),
        "in_range": has_valid_distance
        & model.distance_fence.contains(PLANNED_DISTANCE),
    }
    requests = quotes.select(QUOTE_ID, PLANNED_DISTANCE).dropDuplicates([QUOTE_ID])
    return write_table(requests.withColumns(score_columns), f"{folder}/scored_requests")


def later_period_evaluation(spark: SparkSession, source: str) -> DataFrame:
    """Evaluate the model on each later dataset, with and without outliers, to guide retraining."""
    datasets = {
        name: read_table(spark, source, name, MODEL_INPUT_COLUMNS)
        for name in (TRIP_FEED, LATER_TRIPS)
    }
    model = _fit_fare_line(spark, source)

    def build_metrics(scope: str, condition: Column) -> Column:
        fare, residual = (when(condition, col(name)) for name in (FARE, RESIDUAL))
        return struct(
            lit(scope).alias("scope"),
            count(fare).alias(TRIP_COUNT),
            *regression_metrics(fare, residual),
        )

    scopes = array(
        build_metrics("all", lit(True)),
        build_metrics("fenced", model.is_inside_fences()),
    )
    metrics_by_source = {
        name: model.score(trips).agg(scopes.alias("scopes"))
        for name, trips in datasets.items()
    }
    return union_labelled(metrics_by_source, "source").select(
        "source", inline("scopes")
    )


def model_error_by_segment(spark: SparkSession, source: str) -> DataFrame:
    """Compute bias and RMSE on non-outlier feed trips by hour, weekday and pickup zone."""
    feed = read_table(spark, source, TRIP_FEED, MODEL_INPUT_COLUMNS)
    scored = with_time_features(_fit_fare_line(spark, source).score_fenced(feed))
    partial_sums = scored.groupBy(
        *(col(name).cast("bigint").alias(name) for name in SEGMENTS)
    ).agg(
        count("*").alias("trips"),
        F.sum(RESIDUAL).alias("error"),
        F.sum(col(RESIDUAL) * col(RESIDUAL)).alias("squared_error"),
    )
    segments = partial_sums.unpivot(
        ["trips", "error", "squared_error"], None, "dimension", "segment"
    )
    trip_count = F.sum("trips")
    return segments.groupBy("dimension", "segment").agg(
        trip_count.alias(TRIP_COUNT),
        (F.sum("error") / trip_count).alias("mean_residual"),
        sqrt(F.sum("squared_error") / trip_count).alias("rmse"),
    )


def worst_predictions(spark: SparkSession, source: str) -> DataFrame:
    """Return the ten feed trips with the largest absolute residuals per day, for review.

    Only the latest version of each trip is scored, and outliers are included.
    """
    required_columns = (TRIP_ID, RECEIVED_AT, *MODEL_INPUT_COLUMNS)
    feed = read_table(spark, source, TRIP_FEED, required_columns).select(
        *required_columns
    )
    scored = _fit_fare_line(spark, source).score(
        latest_per_key(feed, [TRIP_ID], [RECEIVED_AT])
    )
    largest_errors = top_per_group(
        scored.withColumn(PICKUP_DATE, date_of(PICKUP_TIME)),
        [PICKUP_DATE],
        [F.abs(RESIDUAL).desc(), TRIP_ID],
        WORST_PER_DAY,
        "error_rank",
    )
    return largest_errors.select(
        PICKUP_DATE, "error_rank", TRIP_ID, DISTANCE, FARE, PREDICTION, RESIDUAL
    )


def residual_density(spark: SparkSession, source: str) -> DataFrame:
    """Compute a 200-point kernel density estimate of the residuals on non-outlier feed trips.

    Returns an empty DataFrame if the model cannot be fitted, since there are no residuals.
    """
    feed = read_table(spark, source, TRIP_FEED, MODEL_INPUT_COLUMNS)
    try:
        model = _fit_fare_line(spark, source)
    except ModelError:
        return create_small_df(spark, [], "point int, residual double, density double")
    return density(
        FrequencyTable.of(model.score_fenced(feed), RESIDUAL),
        RESIDUAL,
        settings.DENSITY_POINTS,
    )


def prediction_interval_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Compute 90% prediction intervals per mile band and their coverage on non-outlier feed trips.

    Each interval spans the 5th to the 95th percentile of the band's training residuals.
    """
    feed = read_table(spark, source, TRIP_FEED, MODEL_INPUT_COLUMNS)
    modelling_set = ModellingSet.of(read_trips(spark, source, MODEL_INPUT_COLUMNS))
    model = FareLineModel.fit(modelling_set)
    band_column = {"mile_band": floor(DISTANCE)}
    residuals = modelling_set.tally.with_columns(
        band_column | {RESIDUAL: model.line.residual(DISTANCE, FARE)}
    )
    intervals, size = materialize(
        compute_quantiles(residuals, RESIDUAL, INTERVAL_ENDS, ["mile_band"]).select(
            "mile_band", col(ROWS).alias("train_rows"), *INTERVAL_ENDS
        )
    )
    is_covered = col(RESIDUAL).between(*map(col, INTERVAL_ENDS))
    coverage = (
        model.score_fenced(feed)
        .withColumns(band_column)
        .join(broadcast_if_small(intervals, size), "mile_band")
        .groupBy("mile_band")
        .agg(
            count("*").alias("test_rows"),
            avg(is_covered.cast("double")).alias("coverage"),
        )
    )
    joined = intervals.join(broadcast_if_small(coverage, size), "mile_band", "left")
    return joined.fillna({"test_rows": 0})


def weekly_backtest(spark: SparkSession, source: str) -> DataFrame:
    """Run an expanding-window backtest: fit on all earlier weeks and test on the next.

    Uses standard-rate trips in the chart range, without outlier removal. All fits and test
    metrics are derived from weekly moments computed in a single scan. Weeks with fewer than 100
    earlier trips are excluded.
    """
    trips = read_trips(spark, source, MODEL_INPUT_COLUMNS)
    weekly_moments = (
        filter_standard_rate_trips(trips, get_default_rate_code(trips))
        .where(is_in_chart_range())
        .groupBy(trunc(date_of(PICKUP_TIME), "week").alias("week_start"))
        .agg(lines.line_moments(DISTANCE, FARE).alias("week"))
    )
    week, history = col("week"), col("history")
    fitted = (
        accumulate_line_moments(
            weekly_moments, "week_start", "week", "history", include_current=False
        )
        .where((history.n >= MIN_BACKTEST_HISTORY) & lines.can_fit_line(history))
        .select("*", *lines.fitted_line(history))
    )
    mse = lines.mean_squared_error(week, col("slope"), col("intercept"))
    return fitted.select(
        "week_start",
        history.n.alias("train_rows"),
        week.n.alias("test_rows"),
        "slope",
        "intercept",
        sqrt(mse).alias("rmse"),
        lines.r_squared(week, mse).alias("r2"),
    )


def quote_accuracy(spark: SparkSession, source: str) -> DataFrame:
    """Evaluate each booking app estimator against metered fares, using the fare model's metrics.

    Quotes are deduplicated and compared with the latest version of their trip, provided it is
    valid and its fare is at most $100. Quotes are pre-aggregated by trip and estimator, so
    frequently quoted or re-sent trips do not skew the join.
    """
    feed = read_table(
        spark, source, TRIP_FEED, (TRIP_ID, RECEIVED_AT, *REQUIRED_COLUMNS)
    )
    eligible_fare = when(is_valid() & is_fare_in_chart_range(), col(FARE))
    versions = feed.select(TRIP_ID, RECEIVED_AT, eligible_fare.alias(FARE))
    fares = latest_per_key(versions, [TRIP_ID], [RECEIVED_AT]).where(isnotnull(FARE))

    required_columns = (QUOTE_ID, TRIP_ID, ESTIMATOR, QUOTED_FARE)
    quotes = read_table(spark, source, FARE_QUOTES, required_columns).select(
        *required_columns
    )
    valid_quotes = quotes.where(isnotnull(TRIP_ID) & is_finite(QUOTED_FARE)).distinct()
    quote_stats = valid_quotes.groupBy(TRIP_ID, ESTIMATOR).agg(
        count("*").alias("quotes"),
        avg(QUOTED_FARE).alias("mean_quote"),
        var_pop(QUOTED_FARE).alias("quote_variance"),
    )
    return (
        quote_stats.join(fares, TRIP_ID)
        .groupBy(ESTIMATOR)
        .agg(
            F.sum("quotes").alias("quote_count"),
            *pooled_regression_metrics(FARE, "quotes", "mean_quote", "quote_variance"),
        )
    )
