WITH held AS (SELECT DISTINCT location_id, forecast_date AS day FROM weather_forecast)
SELECT a.location_id, a.day + 1 AS gap_start, min(b.day) - 1 AS gap_end,
       (min(b.day) - a.day - 1)::INTEGER AS missing_days
FROM held a
JOIN held b ON a.location_id = b.location_id AND a.day < b.day
GROUP BY a.location_id, a.day
HAVING missing_days > 0
