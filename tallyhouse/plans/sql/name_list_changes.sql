SELECT given_name, gender,
       count(*) FILTER (side = 'before') AS rows_before,
       count(*) FILTER (side = 'after') AS rows_after
FROM (SELECT *, 'before' AS side FROM name_gender
      UNION ALL SELECT *, 'after' FROM ${refreshed_names})
GROUP BY given_name, gender
HAVING rows_before <> rows_after
