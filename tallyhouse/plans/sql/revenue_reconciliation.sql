WITH payments AS (
    SELECT refunded, coalesce(amount, 0) AS amount,
           (SELECT count(*) FROM user_session_channel s
            WHERE s.sessionid = t.sessionid) AS listings,
           (SELECT count(channel) FROM user_session_channel s WHERE s.sessionid = t.sessionid) AS a,
           (SELECT count(ts) FROM session_timestamp s WHERE s.sessionid = t.sessionid) AS b
    FROM session_transaction t
)
SELECT CASE WHEN refunded IS NULL THEN 'no_refund_flag'
            WHEN listings = 0 THEN 'no_session'
            WHEN a = 0 THEN 'no_channel'
            WHEN b = 0 THEN 'no_time'
            WHEN a * b > 1 THEN 'multiplied'
            ELSE 'counted_once' END AS outcome,
       count(*) AS transactions,
       sum(amount)::BIGINT AS booked_amount,
       sum(if(refunded IS NULL, 0, amount * a * b))::BIGINT AS reported_amount
FROM payments
GROUP BY outcome
