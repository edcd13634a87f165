WITH compared AS (
    SELECT coalesce(s.id, c.id) AS id, count(s.id) > 0 AS in_source, count(c.id) AS copy_rows,
           concat_ws(',',
               if(bool_or(s.created_at IS DISTINCT FROM c.created_at), 'created_at', NULL),
               if(bool_or(s.score IS DISTINCT FROM c.score), 'score', NULL),
               if(bool_or(s.userid IS DISTINCT FROM c.userid), 'userid', NULL),
               if(bool_or(s.feedback IS DISTINCT FROM c.feedback), 'feedback', NULL)
           ) AS differing
    FROM nps s
    FULL JOIN nps_copy c ON s.id = c.id
    GROUP BY 1
)
SELECT id,
       CASE WHEN copy_rows = 0 THEN 'missing'
            WHEN NOT in_source THEN 'extra'
            WHEN differing <> '' THEN 'changed'
            WHEN copy_rows > 1 THEN 'duplicated' END AS status,
       copy_rows,
       if(status = 'changed', differing, NULL) AS changed_columns
FROM compared
WHERE status IS NOT NULL
