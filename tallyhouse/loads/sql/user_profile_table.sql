WITH sessions AS (
    SELECT *, count(*) OVER (PARTITION BY userid, channel) AS channel_sessions
    FROM ${resolved_sessions}
), scores AS (
    SELECT userid, first(score ORDER BY created_at DESC, id DESC) AS latest_score
    FROM nps
    WHERE score IS NOT NULL AND created_at IS NOT NULL
    GROUP BY userid
)
SELECT userid, count(*) AS sessions, count(*) FILTER (paid) AS paid_sessions,
       min(ts) AS first_ts, max(ts) AS last_ts, sum(net)::BIGINT AS net_revenue,
       first(channel ORDER BY channel_sessions DESC, channel) AS main_channel,
       latest_score
FROM sessions
LEFT JOIN scores USING (userid)
GROUP BY userid, latest_score
