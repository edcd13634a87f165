WITH places AS (
    SELECT location_id FROM forecast_payloads UNION SELECT location_id FROM weather_forecast
), fetches AS (
    SELECT DISTINCT location_id, fetch_id, fetched_at,
           fetch_id IN (SELECT fetch_id FROM ${sound_entries}) AS sound
    FROM forecast_payloads
), counted AS (
    SELECT location_id,
           count(fetch_id) AS fetches,
           count(*) FILTER (sound) AS sound_fetches,
           max(fetched_at) FILTER (sound) AS last_sound_at
    FROM places
    LEFT JOIN fetches USING (location_id)
    GROUP BY location_id
)
SELECT *,
       coalesce(last_sound_at + INTERVAL 24 HOUR < (SELECT max(fetched_at) FROM fetches), true)
           AS stale
FROM counted
