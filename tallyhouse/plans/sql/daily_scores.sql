-- The daily score of the source and of its copy, rounded in integers so that halves are exact.
WITH days AS (
    SELECT origin, strftime(created_at, '%Y-%m-%d') AS date,
           count(score) AS responses,
           count(created_at) FILTER (score IN (9, 10))
               - count(created_at) FILTER (score BETWEEN 0 AND 6) AS net
    FROM (SELECT 'source' AS origin, * FROM nps UNION ALL SELECT 'copy', * FROM nps_copy)
    GROUP BY origin, date
)
SELECT origin, date, responses,
       sign(net) * ((200 * abs(net) + responses) // nullif(2 * responses, 0)) / 100 AS nps_score
FROM days
