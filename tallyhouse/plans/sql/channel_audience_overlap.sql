WITH audiences AS (
    SELECT channel, userid, count(*) OVER (PARTITION BY channel) AS users
    FROM user_session_channel
    WHERE userid IS NOT NULL AND channel IS NOT NULL
    GROUP BY channel, userid
)
SELECT a.channel AS channel_a, b.channel AS channel_b, a.users AS users_a, b.users AS users_b,
       count(*) AS shared_users,
       count(*) / (a.users + b.users - count(*)) AS jaccard
FROM audiences a
JOIN audiences b ON a.userid = b.userid AND a.channel < b.channel
GROUP BY a.channel, b.channel, a.users, b.users
