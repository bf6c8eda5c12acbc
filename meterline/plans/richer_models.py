"""Fare models that extend the baseline citywide regression of fare on distance."""

import logging
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, sqrt, when

from meterline.columns import (
    DISTANCE,
    FARE,
    PASSENGERS,
    PICKUP_ZONE,
    PREDICTION,
    RATE_CODE,
    RECEIVED_AT,
    TRIP_COUNT,
    TRIP_ID,
)
from meterline.functions import lines
from meterline.functions.draws import content_key
from meterline.functions.trips import is_in_chart_range
from meterline.models.fare_line import (
    MODEL_INPUT_COLUMNS,
    ModellingSet,
    StandardRateSet,
    fit_line_or_raise,
)
from meterline.models.multi_feature import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    MultiFeatureModel,
    prepare_feature_rows,
)
from meterline.models.robust_line import fit_lad_line
from meterline.models.selection import forward_selection
from meterline.models.tariffs import TariffModel, prepare_tariff_rows
from meterline.models.zone_effects import fit_zone_effects
from meterline.operators.imputation import FillValues, known_for_cleaning
from meterline.operators.moments import collect_moments, collect_scaled_moments
from meterline.operators.tally import WEIGHT
from meterline.sources.files import Journal
from meterline.sources.frames import create_small_df
from meterline.sources.tables import TRIP_FEED, read_table, read_trips
from meterline.sources.workspace import resolve_output_folder

MIN_ZONE_TRIPS = 30

_log = logging.getLogger(__name__)


def zone_fare_models(spark: SparkSession, source: str) -> DataFrame:
    """Fit a fare regression per pickup zone and compare its RMSE with the citywide model's.

    Zones with fewer than 30 trips or only one distinct distance fall back to the citywide model.
    """
    modelling_set = ModellingSet.of(read_trips(spark, source, MODEL_INPUT_COLUMNS))
    city_slope, city_intercept = map(lit, fit_line_or_raise(modelling_set.moments()))
    zone_moments = col("zone")
    can_fit_zone = (zone_moments.n >= MIN_ZONE_TRIPS) & lines.can_fit_line(zone_moments)
    zone_slope = lines.slope(zone_moments)
    zone_intercept = lines.intercept(zone_moments, zone_slope)
    zone_models_df = (
        modelling_set.rows.groupBy(PICKUP_ZONE)
        .agg(lines.line_moments(DISTANCE, FARE).alias("zone"))
        .withColumns(
            {
                TRIP_COUNT: zone_moments.n,
                "own_line": can_fit_zone,
                "slope": when(can_fit_zone, zone_slope).otherwise(city_slope),
                "intercept": when(can_fit_zone, zone_intercept).otherwise(
                    city_intercept
                ),
            }
        )
    )
    mse_exprs = {
        "rmse": lines.mean_squared_error(zone_moments, col("slope"), col("intercept")),
        "citywide_rmse": lines.mean_squared_error(
            zone_moments, city_slope, city_intercept
        ),
    }
    return zone_models_df.withColumns(
        {name: sqrt(mse) for name, mse in mse_exprs.items()}
    ).drop("zone")


def zone_effects_fare_model(spark: SparkSession, source: str) -> DataFrame:
    """Jointly estimate the additive effect of each pickup and dropoff zone on the fare."""
    modelling_set = ModellingSet.of(read_trips(spark, source, MODEL_INPUT_COLUMNS))
    return fit_zone_effects(modelling_set.rows, modelling_set.moments())


def robust_fare_line(spark: SparkSession, source: str) -> DataFrame:
    """Fit an outlier-robust least absolute deviations (LAD) regression of fare on distance.

    Uses all standard-rate trips in the chart range, without trimming outliers.
    """
    frequencies = StandardRateSet.of(
        read_trips(spark, source, MODEL_INPUT_COLUMNS)
    ).tally.where(is_in_chart_range())
    moments = collect_moments(frequencies.entries, [DISTANCE, FARE], WEIGHT)
    line, mae = fit_lad_line(frequencies, moments, DISTANCE, FARE) or (
        (None, None),
        None,
    )
    return create_small_df(
        spark,
        [(moments.count, *line, mae)],
        "trip_count bigint, slope double, intercept double, mean_abs_error double",
    )


def forward_feature_selection(spark: SparkSession, source: str) -> DataFrame:
    """Run forward selection over five numeric features and report RMSE and R2 at each step."""
    trips = read_trips(spark, source, (*MODEL_INPUT_COLUMNS, PASSENGERS))
    features_df = prepare_feature_rows(
        trips, FillValues.learn(trips, modes=[RATE_CODE, PASSENGERS])
    )
    steps = forward_selection(
        collect_scaled_moments(
            features_df, [*NUMERIC_FEATURES, *CATEGORICAL_FEATURES, FARE]
        ),
        FARE,
    )
    return create_small_df(
        spark,
        [(step_number, *step) for step_number, step in enumerate(steps, start=1)],
        "step int, feature string, rmse double, r2 double",
    )


def multi_feature_fare_model(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Tune a model on distance, duration, passengers, hour and weekday, and score the feed.

    Trains on the raw trips only. The selected hyperparameters and everything needed to reproduce
    the predictions are logged and saved as ``multi_feature_model``.
    """
    input_columns = (*MODEL_INPUT_COLUMNS, PASSENGERS)
    cleaning_exprs = {PASSENGERS: known_for_cleaning(PASSENGERS)}
    trips = read_trips(spark, source, input_columns).withColumns(cleaning_exprs)
    feed = read_table(spark, source, TRIP_FEED, (TRIP_ID, RECEIVED_AT, *input_columns))
    fill_values = FillValues.learn(trips, modes=[RATE_CODE, PASSENGERS])
    tuned = MultiFeatureModel.tune(
        prepare_feature_rows(trips, fill_values), content_key(trips)
    )

    report = tuned.setting._asdict() | asdict(tuned.model)
    report |= {
        "passenger_range": tuned.passenger_range,
        "fill_values": fill_values.modes,
    }
    Journal(
        spark, f"{resolve_output_folder(spark, output)}/multi_feature_model"
    ).append(report)
    _log.info("Multi-feature fare model: %s", report)
    scoring_df = prepare_feature_rows(feed.withColumns(cleaning_exprs), fill_values)
    return scoring_df.select(
        TRIP_ID, RECEIVED_AT, FARE, tuned.prediction().alias(PREDICTION)
    )


def all_rates_fare_model(spark: SparkSession, source: str) -> DataFrame:
    """Fit the base, per-mile and per-minute charge of each tariff, and score the feed.

    Trains on the raw trips only, and also covers flat and negotiated fares.
    """
    feed = read_table(
        spark, source, TRIP_FEED, (TRIP_ID, RECEIVED_AT, *MODEL_INPUT_COLUMNS)
    )
    model = TariffModel.fit(
        prepare_tariff_rows(read_trips(spark, source, MODEL_INPUT_COLUMNS))
    )
    return model.score(prepare_tariff_rows(feed)).select(
        TRIP_ID, RECEIVED_AT, FARE, PREDICTION
    )
