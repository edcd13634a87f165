-- The users that the back-test scores, and whether each stayed away for four weeks.
WITH days AS (
    SELECT userid, day - DATE '2024-03-01' AS since_cutoff FROM ${known_activity}
)
SELECT userid, NOT bool_or(since_cutoff BETWEEN 0 AND 27) AS churned
FROM days
GROUP BY userid
HAVING bool_or(since_cutoff BETWEEN -90 AND -1)
