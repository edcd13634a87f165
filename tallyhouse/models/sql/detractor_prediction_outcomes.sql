-- The answers that the back-test scores, and whether each came from a detractor.
SELECT id, userid, score <= 6 AS detractor
FROM nps
WHERE score BETWEEN 0 AND 10 AND userid IS NOT NULL AND created_at >= TIMESTAMP '2024-01-01'
