SELECT date_trunc('hour', ts) AS hour_start, channel, count(*) AS session_rows
FROM ${logged_sessions}
WHERE ts IS NOT NULL
GROUP BY hour_start, channel
