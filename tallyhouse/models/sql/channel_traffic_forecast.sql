-- With a constant per weekday, the slope is that of the values centred within their weekday.
WITH counts AS (
    SELECT channel, day - DATE '2023-01-01' AS x, count(DISTINCT userid) AS users
    FROM ${known_activity}
    WHERE channel IS NOT NULL AND day BETWEEN DATE '2023-01-01' AND DATE '2024-03-31'
    GROUP BY channel, day
), calendar AS (
    SELECT channel, unnest(range(DATE '2024-04-29' - DATE '2023-01-01')) AS x
    FROM (SELECT DISTINCT channel FROM counts)
), series AS (
    SELECT channel, x, DATE '2023-01-01' + x::INTEGER AS target_date,
           if(target_date <= DATE '2024-03-31', coalesce(users, 0), NULL) AS y
    FROM calendar
    LEFT JOIN counts USING (channel, x)
), centred AS (
    SELECT *, x - avg(x) FILTER (y IS NOT NULL) OVER weekday AS dx, avg(y) OVER weekday AS level
    FROM series
    WINDOW weekday AS (PARTITION BY channel, dayofweek(target_date))
), fitted AS (
    SELECT *, level + dx * regr_slope(y - level, dx) OVER (PARTITION BY channel) AS fit FROM centred
)
SELECT channel, target_date, if(fit < 1e-6, 0, fit) AS predicted_users
FROM fitted
WHERE y IS NULL
