WITH months AS (
    SELECT channel, month, count(DISTINCT userid) AS users, sum(net)::BIGINT AS net
    FROM ${resolved_sessions}
    GROUP BY channel, month
)
SELECT m.channel, strftime(m.month, '%Y-%m') AS year_month,
       m.users AS unique_users,
       m.net AS net_revenue,
       m.users - coalesce(p.users, 0) AS users_change,
       m.net - coalesce(p.net, 0) AS revenue_change,
       m.net - coalesce(y.net, 0) AS revenue_change_year,
       (SELECT sum(e.net)::BIGINT FROM months e
        WHERE e.channel = m.channel AND year(e.month) = year(m.month) AND e.month <= m.month
       ) AS revenue_to_date
FROM months m
LEFT JOIN months p ON p.channel = m.channel AND p.month + INTERVAL 1 MONTH = m.month
LEFT JOIN months y ON y.channel = m.channel AND y.month + INTERVAL 12 MONTH = m.month
