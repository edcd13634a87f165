SELECT score,
       count(DISTINCT id) AS responses,
       count(DISTINCT id) FILTER (sessionid IS NOT NULL) AS returned_responses,
       count(sessionid) AS followup_sessions,
       coalesce(sum(net), 0)::BIGINT AS followup_revenue
FROM ${attributable_answers} a
LEFT JOIN ${resolved_sessions} s
    ON s.userid = a.userid AND s.ts > a.created_at AND s.ts <= a.created_at + INTERVAL 720 HOUR
GROUP BY score
