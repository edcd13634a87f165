WITH placed AS (
    SELECT worth, arg_max(s.channel, s.k) AS channel
    FROM ${scored_answers} a
    LEFT JOIN ${resolved_sessions} s ON s.userid = a.userid AND s.ts <= a.created_at
    GROUP BY a.id, worth
)
SELECT channel, count(*) AS responses, avg(worth) AS nps_score
FROM placed
GROUP BY channel
