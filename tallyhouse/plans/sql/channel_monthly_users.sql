SELECT year_month, channel,
       count(DISTINCT userid) AS unique_users,
       count(DISTINCT userid) FILTER (paid) AS paid_users,
       paid_users / nullif(unique_users, 0) AS conversion_rate
FROM ${logged_payments}
GROUP BY year_month, channel
