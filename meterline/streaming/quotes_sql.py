"""DuckDB reference query for the final result of the quote stream."""

from meterline.plans.shared_sql import IS_VALID

STREAM_QUOTE_ERRORS = f"""
SELECT DISTINCT quote_id, received_at, trip_id, quoted_fare, fare_amount,
    fare_amount - quoted_fare AS residual
FROM (SELECT * FROM trip_feed WHERE {IS_VALID}) JOIN fare_quotes USING (trip_id)
WHERE isfinite(quoted_fare) AND received_at BETWEEN quoted_at AND quoted_at + INTERVAL 24 HOUR
"""
