SELECT userid, coalesce(sum(amount) FILTER (refunded IS NOT NULL), 0)::BIGINT AS gross_revenue
FROM user_session_channel
LEFT JOIN session_transaction USING (sessionid)
GROUP BY userid
