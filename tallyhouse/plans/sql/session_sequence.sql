SELECT userid,
       row_number() OVER (
           PARTITION BY userid ORDER BY ts NULLS LAST, sessionid, channel NULLS FIRST
       ) AS seq_asc,
       count(*) OVER (PARTITION BY userid) + 1 - seq_asc AS seq_desc,
       sessionid, channel, ts
FROM ${logged_sessions}
