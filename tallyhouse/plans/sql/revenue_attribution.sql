WITH sessions AS ${resolved_sessions}
SELECT touch.channel,
       coalesce(sum(sale.net) FILTER (touch.k = 1), 0)::BIGINT AS first_touch,
       coalesce(sum(sale.net) FILTER (touch.k = sale.k), 0)::BIGINT AS last_touch,
       coalesce(fsum(sale.net / sale.k), 0) AS linear_touch
FROM sessions touch
LEFT JOIN (SELECT * FROM sessions WHERE net <> 0) sale
    ON sale.userid = touch.userid AND sale.k >= touch.k
GROUP BY touch.channel
