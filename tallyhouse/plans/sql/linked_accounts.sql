WITH RECURSIVE links AS (
    SELECT DISTINCT a.userid AS one, b.userid AS other
    FROM user_session_channel a
    JOIN user_session_channel b ON a.sessionid = b.sessionid AND a.userid <> b.userid
), reach (userid, reached) AS (
    SELECT DISTINCT userid, userid FROM user_session_channel WHERE userid IS NOT NULL
    UNION
    SELECT userid, other FROM reach JOIN links ON reached = one
)
SELECT userid, min(reached) AS group_id, count(*) AS group_size
FROM reach
GROUP BY userid
