SELECT lead_days, count(*) AS pairs, avg(miss) AS mean_error, avg(abs(miss)) AS mean_abs_error,
       sqrt(avg(miss * miss)) AS rms_error
FROM ${forecast_errors}
GROUP BY lead_days
