WITH sessions AS ${resolved_sessions}
SELECT a.channel AS from_channel, b.channel AS to_channel,
       count(*) AS moves,
       count(*) FILTER (b.paid) AS paid_moves,
       count(*) / sum(count(*)) OVER (PARTITION BY a.channel) AS share
FROM sessions a
JOIN sessions b ON a.userid = b.userid AND a.k + 1 = b.k
GROUP BY a.channel, b.channel
