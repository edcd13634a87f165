-- The logged sessions whose user and time are known.
SELECT *, ts::DATE AS day, date_trunc('month', ts)::DATE AS month
FROM ${logged_sessions}
WHERE userid IS NOT NULL AND ts IS NOT NULL
