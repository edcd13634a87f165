WITH versions AS (
    SELECT *, false AS fetched FROM weather_forecast
    UNION ALL
    SELECT location_id, forecast_date, day_temp, min_temp, max_temp, fetched_at, true
    FROM ${forecast_flatten}
)
SELECT * EXCLUDE (fetched)
FROM versions
QUALIFY 1 = row_number() OVER (
    PARTITION BY location_id, forecast_date
    ORDER BY created_date DESC NULLS FIRST, fetched DESC,
             day_temp DESC NULLS LAST, min_temp DESC NULLS LAST, max_temp DESC NULLS LAST
)
