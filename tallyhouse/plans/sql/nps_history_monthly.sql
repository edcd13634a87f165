SELECT strftime(created_at, '%Y-%m') AS year_month,
       count(*) AS responses,
       (count(*) FILTER (score IN (9, 10)) - count(*) FILTER (score BETWEEN 0 AND 6)) / count(*)
           AS nps_score
FROM (SELECT * FROM nps UNION SELECT * FROM ${bulk_load_csv})
WHERE created_at IS NOT NULL AND score IS NOT NULL
GROUP BY year_month
