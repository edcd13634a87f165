SELECT strftime(created_at, '%Y-%m-%d') AS date,
       count(score) AS responses,
       count(created_at) FILTER (score IN (9, 10)) AS promoters,
       count(created_at) FILTER (score BETWEEN 0 AND 6) AS detractors
FROM nps
GROUP BY date
