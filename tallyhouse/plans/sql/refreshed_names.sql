-- The name list after all deliveries: the newest accepted one, or else what was stored.
WITH accepted AS ${accepted_deliveries}
SELECT given_name, gender
FROM ${delivered_lines}
WHERE kind = 'good' AND delivered_on = (SELECT max(delivered_on) FROM accepted)
UNION ALL
SELECT given_name, gender FROM name_gender WHERE NOT EXISTS (SELECT 1 FROM accepted)
