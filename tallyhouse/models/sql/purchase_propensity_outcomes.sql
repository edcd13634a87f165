-- The sessions that the back-test scores, and whether each was paid.
SELECT sessionid, userid, paid FROM ${resolved_sessions} WHERE ts >= TIMESTAMP '2024-01-01'
