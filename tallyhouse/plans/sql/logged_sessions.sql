-- Every listing of a session with every time of it.
SELECT userid, sessionid, channel, ts, strftime(ts, '%Y-%m') AS year_month
FROM user_session_channel
JOIN session_timestamp USING (sessionid)
