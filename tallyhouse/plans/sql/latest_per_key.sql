SELECT *, count(*) OVER (PARTITION BY location_id, forecast_date) - 1 AS superseded
FROM weather_forecast
QUALIFY 1 = row_number() OVER (
    PARTITION BY location_id, forecast_date
    ORDER BY created_date DESC NULLS FIRST,
             day_temp DESC NULLS LAST, min_temp DESC NULLS LAST, max_temp DESC NULLS LAST
)
