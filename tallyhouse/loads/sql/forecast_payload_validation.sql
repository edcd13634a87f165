WITH fetches AS (
    SELECT DISTINCT fetch_id, location_id, body, if(json_valid(body), body, NULL)::JSON AS doc
    FROM forecast_payloads
), counted AS (
    SELECT *, if(json_type(doc, '$.daily') = 'ARRAY', json_array_length(doc, '$.daily'), NULL) AS n
    FROM fetches
)
SELECT fetch_id, location_id,
       CASE WHEN coalesce(body, '') = '' THEN 'no_body'
            WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'not_json'
            WHEN n IS NULL THEN 'no_daily'
            WHEN n < 7 THEN 'too_short'
            WHEN fetch_id NOT IN (SELECT fetch_id FROM ${sound_entries}) THEN 'bad_entry'
            ELSE 'sound' END AS status,
       n::INTEGER AS entries
FROM counted
