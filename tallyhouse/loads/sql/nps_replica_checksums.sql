-- A day is in sync if every distinct row occurs equally often in both tables.
WITH copies AS (
    SELECT id, created_at, score, userid, feedback,
           count(*) FILTER (in_source) AS in_source_rows,
           count(*) FILTER (NOT in_source) AS in_copy_rows
    FROM (SELECT *, true AS in_source FROM nps UNION ALL SELECT *, false FROM nps_copy)
    GROUP BY id, created_at, score, userid, feedback
)
SELECT strftime(created_at, '%Y-%m-%d') AS date,
       sum(in_source_rows)::BIGINT AS source_rows,
       sum(in_copy_rows)::BIGINT AS copy_rows,
       bool_and(in_source_rows = in_copy_rows) AS in_sync
FROM copies
GROUP BY date
