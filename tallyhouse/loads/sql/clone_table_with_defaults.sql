SELECT * FROM weather_forecast
UNION ALL
SELECT location_id, forecast_date, day_temp, min_temp, max_temp, TIMESTAMP '2024-03-20 00:00:00'
FROM ${forecast_flatten}
