WITH answers AS (
    SELECT userid, score,
           CASE WHEN score <= 6 THEN 'detractor' WHEN score <= 8 THEN 'passive' ELSE 'promoter' END
               AS band,
           row_number() OVER (PARTITION BY userid ORDER BY created_at, id) AS k
    FROM ${attributable_answers}
)
SELECT a.band AS from_group, b.band AS to_group,
       count(*) AS moves, count(DISTINCT a.userid) AS users, avg(b.score - a.score) AS mean_change
FROM answers a
JOIN answers b ON a.userid = b.userid AND a.k + 1 = b.k
GROUP BY a.band, b.band
