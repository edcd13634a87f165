SELECT id, created_at, score, userid, feedback,
       CASE WHEN status IS NULL THEN 'kept'
            WHEN status = 'missing' THEN 'inserted'
            WHEN status = 'extra' THEN 'deleted'
            ELSE 'updated' END AS last_change
FROM nps
FULL JOIN ${nps_replica_diff} USING (id)
