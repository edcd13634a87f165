WITH weeks AS (
    SELECT location_id, date_trunc('week', forecast_date)::DATE AS week_start,
           count(*) AS days_held,
           avg(day_temp) FILTER (isfinite(day_temp)) AS mean_day_temp,
           min(min_temp) FILTER (isfinite(min_temp)) AS lowest_temp,
           max(max_temp) FILTER (isfinite(max_temp)) AS highest_temp
    FROM ${latest_per_key}
    GROUP BY location_id, week_start
)
SELECT * REPLACE (if(abs(mean_day_temp) < 1e-9, 0, mean_day_temp) AS mean_day_temp) FROM weeks
