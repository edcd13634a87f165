WITH users AS (
    SELECT arg_min(channel, k) AS first_channel,
           count(*) FILTER (paid) AS purchases,
           epoch_us(min(ts) FILTER (paid)) - epoch_us(min(ts)) AS wait
    FROM ${resolved_sessions}
    GROUP BY userid
)
SELECT first_channel,
       count(*) AS users,
       count(*) FILTER (purchases >= 1) AS buyers,
       count(*) FILTER (purchases >= 2) AS repeat_buyers,
       median(wait::DOUBLE) / 1000000 AS median_wait_seconds
FROM users
GROUP BY first_channel
