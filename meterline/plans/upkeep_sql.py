"""DuckDB SQL reference queries for the incremental update jobs."""

from meterline.plans.shared_sql import (
    CORRELATION,
    IN_CHART_RANGE,
    IS_STANDARD_RATE,
    IS_VALID,
    LINE_COEFFICIENTS,
    MODEL_TABLES,
    PICKUP_HOUR,
    mode_sql,
    fences,
    finite_sql,
    within_fences_sql,
    fill_with_mode_sql,
    quantile_sql,
    trim_outliers_sql,
)


def _candidate_evaluation_ctes(source: str, current_model_cte: str) -> str:
    """Build CTEs for the evaluation (``<source>_trial``) and chosen model (``<source>_winner``)."""

    def rmse_sql(model_cte: str) -> str:
        prediction = f"(SELECT intercept FROM {model_cte}) + (SELECT slope FROM {model_cte}) * trip_distance"
        return (
            f"(SELECT sqrt(avg((fare_amount - ({prediction})) ^ 2)) FROM {source}_test)"
        )

    standard_rate_sql = f"FROM {source} WHERE {IS_STANDARD_RATE}"
    cutoff_time = (
        f"(SELECT {quantile_sql('tpep_pickup_datetime', 4, 5)} {standard_rate_sql})"
    )
    return f"""
    {source}_earlier AS ({standard_rate_sql} AND tpep_pickup_datetime <= {cutoff_time}),
    {source}_test AS ({standard_rate_sql} AND tpep_pickup_datetime > {cutoff_time} AND {IN_CHART_RANGE}),
    {source}_line AS (SELECT count(*) AS train_rows, {LINE_COEFFICIENTS} FROM {trim_outliers_sql(f"{source}_earlier")}),
    {source}_trial AS (
        SELECT *, coalesce(candidate_rmse < current_rmse, false) AS promoted
        FROM (SELECT '{source}' AS source, *, (SELECT count(*) FROM {source}_test) AS test_rows,
                {rmse_sql(current_model_cte)} AS current_rmse, {rmse_sql(f"{source}_line")} AS candidate_rmse
            FROM {source}_line)),
    {source}_winner AS (
        SELECT if(promoted, slope, (SELECT slope FROM {current_model_cte})) AS slope,
            if(promoted, intercept, (SELECT intercept FROM {current_model_cte})) AS intercept
        FROM {source}_trial)"""


RETRAIN_AND_PROMOTE = f"""
WITH {MODEL_TABLES}, {_candidate_evaluation_ctes("trip_feed", "fare_line")},
    {_candidate_evaluation_ctes("later_trips", "trip_feed_winner")}
FROM trip_feed_trial UNION ALL FROM later_trips_trial
"""


def _step_summary_sql(sources: tuple[str, ...]) -> str:
    fare_trimmed_sql = within_fences_sql("fare_amount", "standard")
    peak_hour = mode_sql(PICKUP_HOUR, "valid")
    return f"""(
    WITH added AS ({" UNION ALL BY NAME ".join(f"FROM {source}" for source in sources)}),
        valid AS (FROM added WHERE {IS_VALID}),
        up_to_100 AS (FROM valid WHERE fare_amount <= 100),
        standard AS (FROM valid WHERE {fill_with_mode_sql("ratecodeid", "added")} = 1),
        fare_fences AS ({fences("fare_amount", "standard")}),
        distance_fences AS ({fences("trip_distance", fare_trimmed_sql)})
    SELECT {len(sources)} AS step, '{sources[-1]}' AS source,
        (SELECT count(*) FROM added) AS row_count, (SELECT count(*) FROM valid) AS valid_count,
        {mode_sql(finite_sql("ratecodeid"), "added")} AS rate_fill,
        (SELECT avg({finite_sql("tip_amount")}) FROM added) AS tip_fill,
        (SELECT median(fare_amount) FROM up_to_100) AS median_fare,
        {mode_sql("fare_amount", "up_to_100")} AS mode_fare, {peak_hour} AS peak_hour,
        (SELECT count(*) FROM valid WHERE {PICKUP_HOUR} = {peak_hour}) AS peak_trips,
        (SELECT {CORRELATION} FROM valid WHERE {IN_CHART_RANGE}) AS correlation,
        (SELECT low FROM fare_fences) AS fare_low, (SELECT high FROM fare_fences) AS fare_high,
        (SELECT low FROM distance_fences) AS distance_low,
        (SELECT high FROM distance_fences) AS distance_high, *
    FROM (SELECT count(*) AS model_rows, {LINE_COEFFICIENTS} FROM {trim_outliers_sql("standard")}))"""


_SOURCES = ("raw_trips", "trip_feed", "later_trips")

ROLL_ANALYSIS_FORWARD = " UNION ALL ".join(
    _step_summary_sql(_SOURCES[:count]) for count in (1, 2, 3)
)
