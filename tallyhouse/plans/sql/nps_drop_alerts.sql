WITH answers AS (
    SELECT created_at::DATE AS day, worth FROM ${scored_answers} WHERE created_at IS NOT NULL
), days AS (
    SELECT day AS response_date, count(*) AS responses, avg(worth) AS nps_score
    FROM answers
    GROUP BY day
), compared AS (
    SELECT response_date, responses, nps_score,
           count(worth) AS baseline_responses,
           avg(worth) AS baseline_nps,
           avg(worth) - 3 * sqrt(var_pop(worth) / responses) AS threshold
    FROM days
    LEFT JOIN answers ON day BETWEEN response_date - 28 AND response_date - 1
    GROUP BY response_date, responses, nps_score
)
SELECT * EXCLUDE (threshold),
       if(abs(threshold) < 1e-9, 0, threshold) AS alert_below,
       coalesce(alert_below - nps_score > 1e-9, false) AS alert
FROM compared
