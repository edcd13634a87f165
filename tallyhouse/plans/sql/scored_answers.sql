-- The answers that have a score, with what each is worth to the Net Promoter Score.
SELECT *, CASE WHEN score IN (9, 10) THEN 1 WHEN score BETWEEN 0 AND 6 THEN -1 ELSE 0 END AS worth
FROM nps
WHERE score IS NOT NULL
