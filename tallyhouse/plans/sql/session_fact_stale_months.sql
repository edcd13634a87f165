WITH differences AS (
    SELECT *, 1 AS sign FROM (FROM session_transaction EXCEPT ALL FROM session_transaction_copy)
    UNION ALL
    SELECT *, -1 FROM (FROM session_transaction_copy EXCEPT ALL FROM session_transaction)
)
SELECT year_month, count(DISTINCT sessionid) AS changed_sessions,
       coalesce(sum(sign * amount) FILTER (refunded IS NOT NULL), 0)::BIGINT AS gross_change,
       coalesce(sum(sign * amount) FILTER (NOT refunded), 0)::BIGINT AS net_change
FROM ${logged_sessions}
JOIN differences USING (sessionid)
GROUP BY year_month
