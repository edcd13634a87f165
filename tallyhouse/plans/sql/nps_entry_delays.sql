WITH delays AS (
    SELECT ((SELECT min(entered_at) FROM nps_entry_log l WHERE l.id = n.id)::DATE
            - created_at::DATE)::INT AS delay_days
    FROM nps n
)
SELECT delay_days, count(*) AS answers,
       CASE WHEN delay_days IS NOT NULL THEN
           (SELECT avg((other.delay_days <= d.delay_days)::INT) FROM delays other)
       END AS covered_share
FROM delays d
GROUP BY delay_days
