-- The logged sessions, once per payment or once if they have none.
SELECT s.sessionid, userid, channel, ts, year_month,
       t.sessionid IS NOT NULL AS paid, refunded, amount
FROM ${logged_sessions} s
LEFT JOIN session_transaction t ON s.sessionid = t.sessionid
