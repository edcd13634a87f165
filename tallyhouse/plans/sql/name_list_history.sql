-- A row's deliveries belong to one run if the next delivery without it is the same.
WITH accepted AS ${accepted_deliveries},
held AS (
    SELECT given_name, gender, delivered_on,
           list(delivered_on) OVER (PARTITION BY given_name, gender) AS all_held
    FROM ${delivered_lines}
    JOIN accepted USING (delivered_on)
    WHERE kind = 'good'
    GROUP BY given_name, gender, delivered_on
), ended AS (
    SELECT given_name, gender, h.delivered_on,
           min(a.delivered_on) FILTER (NOT list_contains(all_held, a.delivered_on)) AS valid_to
    FROM held h
    LEFT JOIN accepted a ON a.delivered_on > h.delivered_on
    GROUP BY given_name, gender, h.delivered_on
)
SELECT given_name, gender, min(delivered_on) AS valid_from, valid_to
FROM ended
GROUP BY given_name, gender, valid_to
