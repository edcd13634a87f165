-- What users are clustered by.
SELECT userid, count(*) AS sessions, sum(net)::BIGINT AS net_revenue,
       (max(max(ts::DATE)) OVER () - max(ts::DATE))::INTEGER AS idle_days
FROM ${resolved_sessions}
GROUP BY userid
