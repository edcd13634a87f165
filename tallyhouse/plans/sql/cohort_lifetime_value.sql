WITH sessions AS ${resolved_sessions},
members AS (
    SELECT userid, channel AS first_channel, month AS cohort,
           count(*) OVER (PARTITION BY channel, month) AS cohort_users
    FROM sessions
    WHERE k = 1
)
SELECT first_channel, strftime(cohort, '%Y-%m') AS cohort_month,
       date_diff('month', cohort, month)::INTEGER AS months_since,
       cohort_users,
       sum(net)::BIGINT AS net_revenue,
       sum(sum(net)) OVER (PARTITION BY first_channel, cohort ORDER BY month) / cohort_users
           AS value_per_user
FROM sessions
JOIN members USING (userid)
GROUP BY first_channel, cohort, month, cohort_users
