SELECT year_month, count(DISTINCT userid) AS active_users, count(DISTINCT group_id) AS active_people
FROM ${known_activity}
JOIN ${linked_accounts} USING (userid)
GROUP BY year_month
