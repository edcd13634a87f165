WITH owners AS (
    SELECT sessionid, min(userid) AS userid, min(channel) AS channel,
           count(DISTINCT userid) > 1 OR count(DISTINCT channel) > 1 AS several_owners
    FROM user_session_channel
    GROUP BY sessionid
), times AS (
    SELECT sessionid, min(ts) AS ts, count(DISTINCT ts) > 1 AS several_times
    FROM session_timestamp
    GROUP BY sessionid
), sales AS (
    SELECT sessionid, count(*) AS payments,
           sum(amount) FILTER (refunded IS NOT NULL) AS gross,
           sum(amount) FILTER (NOT refunded) AS net
    FROM session_transaction
    GROUP BY sessionid
)
SELECT sessionid, userid, channel, ts,
       (several_owners OR several_times) IS TRUE AS conflicting,
       coalesce(payments, 0) AS transactions,
       coalesce(gross, 0)::BIGINT AS gross_revenue,
       coalesce(net, 0)::BIGINT AS net_revenue
FROM owners
FULL JOIN times USING (sessionid)
FULL JOIN sales USING (sessionid)
WHERE sessionid IS NOT NULL
