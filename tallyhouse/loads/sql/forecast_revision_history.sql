WITH entries AS (
    SELECT location_id, forecast_date, fetched_at, max([day_temp, min_temp, max_temp]) AS temps
    FROM ${forecast_flatten}
    GROUP BY location_id, forecast_date, fetched_at
), changes AS (
    SELECT * FROM entries
    QUALIFY temps IS DISTINCT FROM
        lag(temps) OVER (PARTITION BY location_id, forecast_date ORDER BY fetched_at)
)
SELECT location_id, forecast_date, fetched_at AS valid_from,
       lead(fetched_at)
           OVER (PARTITION BY location_id, forecast_date ORDER BY fetched_at) AS valid_to,
       temps[1] AS day_temp, temps[2] AS min_temp, temps[3] AS max_temp
FROM changes
