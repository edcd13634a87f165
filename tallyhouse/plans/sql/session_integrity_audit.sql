WITH listed AS (
    SELECT 'user_session_channel' AS table_name, sessionid,
           userid IS NULL OR channel IS NULL AS has_null,
           sessionid IN (SELECT sessionid FROM session_timestamp) AS matched,
           count(*) AS copies
    FROM user_session_channel GROUP BY userid, sessionid, channel
    UNION ALL
    SELECT 'session_timestamp', sessionid, ts IS NULL,
           sessionid IN (SELECT sessionid FROM user_session_channel), count(*)
    FROM session_timestamp GROUP BY sessionid, ts
    UNION ALL
    SELECT 'session_transaction', sessionid, refunded IS NULL OR amount IS NULL,
           sessionid IN (SELECT sessionid FROM user_session_channel), count(*)
    FROM session_transaction GROUP BY sessionid, refunded, amount
), versioned AS (
    SELECT *, count(*) OVER (PARTITION BY table_name, sessionid) AS versions FROM listed
)
SELECT table_name,
       coalesce(sum(copies), 0)::BIGINT AS total_rows,
       coalesce(sum(copies) FILTER (sessionid IS NULL), 0)::BIGINT AS null_id_rows,
       coalesce(sum(copies) FILTER (has_null), 0)::BIGINT AS null_value_rows,
       coalesce(sum(copies - 1), 0)::BIGINT AS surplus_rows,
       count(DISTINCT sessionid) FILTER (versions > 1) AS conflicting_ids,
       coalesce(sum(copies) FILTER (sessionid IS NOT NULL AND matched IS NOT TRUE), 0)::BIGINT
           AS unmatched_rows
FROM (VALUES ('user_session_channel'), ('session_timestamp'), ('session_transaction'))
     AS t (table_name)
LEFT JOIN versioned USING (table_name)
GROUP BY table_name
