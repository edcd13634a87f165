-- The answers with a score on the scale, a user and a time.
SELECT * FROM nps WHERE score BETWEEN 0 AND 10 AND userid IS NOT NULL AND created_at IS NOT NULL
