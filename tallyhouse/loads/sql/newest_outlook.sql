SELECT location_id, entry_no, fetch_id, forecast_date, day_temp, min_temp, max_temp
FROM ${forecast_flatten}
QUALIFY rank() OVER (PARTITION BY location_id ORDER BY fetched_at DESC, fetch_id DESC) = 1
