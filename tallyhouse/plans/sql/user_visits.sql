WITH paused AS (
    SELECT *, epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY userid ORDER BY ts)) AS pause
    FROM ${known_activity}
), numbered AS (
    SELECT *,
           count(*) FILTER (pause IS NULL OR pause > 30 * 60 * 1000000)
               OVER (PARTITION BY userid ORDER BY ts) AS visit_no
    FROM paused
)
SELECT userid, visit_no, min(ts) AS started_at, max(ts) AS ended_at,
       count(DISTINCT sessionid) AS sessions
FROM numbered
GROUP BY userid, visit_no
