WITH active AS (
    SELECT DISTINCT userid, month, min(month) OVER (PARTITION BY userid) AS first_month
    FROM ${known_activity}
), carried AS (
    SELECT userid, (month + INTERVAL 1 MONTH)::DATE AS month, true AS was_active FROM active
)
SELECT strftime(month, '%Y-%m') AS year_month,
       count(first_month) AS active_users,
       count(*) FILTER (first_month = month) AS new_users,
       count(first_month) FILTER (was_active) AS retained_users,
       count(*) FILTER (first_month < month AND was_active IS NULL) AS returned_users,
       count(*) FILTER (first_month IS NULL) AS lapsed_users
FROM active
FULL JOIN carried USING (userid, month)
WHERE month <= (SELECT max(month) FROM active)
GROUP BY year_month
