WITH members AS (
    SELECT userid, min(month) AS cohort, count(*) OVER (PARTITION BY min(month)) AS cohort_users
    FROM ${known_activity}
    GROUP BY userid
)
SELECT strftime(cohort, '%Y-%m') AS cohort_month,
       date_diff('month', cohort, month)::INTEGER AS months_since,
       cohort_users,
       count(DISTINCT userid) AS active_users,
       active_users / cohort_users AS retention
FROM ${known_activity}
JOIN members USING (userid)
GROUP BY cohort, month, cohort_users
