SELECT year_month, count(DISTINCT userid) AS active_users
FROM ${logged_sessions}
GROUP BY year_month
ORDER BY year_month NULLS LAST
