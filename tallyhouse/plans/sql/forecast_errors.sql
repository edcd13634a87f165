-- Each forecast for a later day, less the last value given on that day itself.
WITH entries AS ${forecast_flatten},
settled AS (
    SELECT location_id, forecast_date,
           first(day_temp ORDER BY fetched_at DESC, fetch_id DESC) AS settled_temp
    FROM entries
    WHERE entry_no = 0
    GROUP BY location_id, forecast_date
)
SELECT location_id, entry_no AS lead_days, day_temp - settled_temp AS miss
FROM entries
JOIN settled USING (location_id, forecast_date)
WHERE entry_no > 0
