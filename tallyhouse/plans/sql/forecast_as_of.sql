SELECT location_id, forecast_date, day_temp, min_temp, max_temp, fetched_at AS created_date
FROM ${forecast_flatten}
WHERE fetched_at <= TIMESTAMP '2024-03-05 12:00:00'
QUALIFY 1 = row_number() OVER (
    PARTITION BY location_id, forecast_date
    ORDER BY fetched_at DESC, day_temp DESC, min_temp DESC, max_temp DESC
)
