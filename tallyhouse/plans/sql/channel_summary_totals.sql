SELECT ['month_channel', 'month', 'channel', 'all'][grouping(year_month, channel) + 1] AS grain,
       year_month, channel,
       count(DISTINCT userid) AS unique_users,
       count(DISTINCT userid) FILTER (paid) AS paid_users,
       coalesce(sum(amount) FILTER (refunded IS NOT NULL), 0)::BIGINT AS gross_revenue,
       coalesce(sum(amount) FILTER (NOT refunded), 0)::BIGINT AS net_revenue
FROM ${logged_payments}
WHERE ts IS NOT NULL AND channel IS NOT NULL
GROUP BY CUBE (year_month, channel)
HAVING count(*) > 0
