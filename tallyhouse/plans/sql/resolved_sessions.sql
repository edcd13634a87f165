-- One row per session that has a user, a channel and a time, with the least of each.
WITH owners AS (
    SELECT sessionid, min(userid) AS userid, min(channel) AS channel
    FROM user_session_channel
    GROUP BY sessionid
), times AS (
    SELECT sessionid, min(ts) AS ts FROM session_timestamp GROUP BY sessionid
), sales AS (
    SELECT sessionid, true AS paid, sum(amount) FILTER (NOT refunded) AS net
    FROM session_transaction
    GROUP BY sessionid
)
SELECT sessionid, userid, channel, ts,
       date_trunc('month', ts)::DATE AS month,
       coalesce(paid, false) AS paid,
       coalesce(net, 0)::BIGINT AS net,
       row_number() OVER (PARTITION BY userid ORDER BY ts, sessionid) AS k
FROM owners
JOIN times USING (sessionid)
LEFT JOIN sales USING (sessionid)
WHERE userid IS NOT NULL AND channel IS NOT NULL AND ts IS NOT NULL
