WITH lines AS (
    SELECT location_id, count(*) AS pairs,
           regr_intercept(miss, lead_days) AS a, regr_slope(miss, lead_days) AS b
    FROM ${forecast_errors}
    GROUP BY location_id
    HAVING count(DISTINCT lead_days) >= 2
)
SELECT location_id, pairs, if(abs(a) < 1e-9, 0, a) AS intercept, if(abs(b) < 1e-9, 0, b) AS slope
FROM lines
