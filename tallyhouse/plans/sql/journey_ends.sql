SELECT userid,
       arg_min_null(channel, seq_asc) AS first_channel, arg_min_null(ts, seq_asc) AS first_ts,
       arg_max_null(channel, seq_asc) AS last_channel, arg_max_null(ts, seq_asc) AS last_ts
FROM ${session_sequence}
WHERE userid IS NOT NULL
GROUP BY userid
