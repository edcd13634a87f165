-- Every entry of every distinct fetch, with null for a value that is not a proper number.
WITH fetches AS (
    SELECT DISTINCT fetch_id, location_id, fetched_at, if(json_valid(body), body, NULL)::JSON AS doc
    FROM forecast_payloads
), listed AS (
    SELECT *, json_extract(doc, '$.daily[*]') AS daily FROM fetches
), entries AS (
    SELECT fetch_id, location_id, fetched_at,
           (doc -> '$.timezone_offset')::VARCHAR AS offset_text,
           unnest(daily) AS entry, generate_subscripts(daily, 1) - 1 AS entry_no
    FROM listed
)
SELECT fetch_id, location_id, fetched_at, entry_no::INTEGER AS entry_no,
       TRY_CAST(regexp_extract(offset_text, '^-?[0-9]+$') AS BIGINT) AS utc_offset,
       TRY_CAST(regexp_extract((entry -> '$.dt')::VARCHAR, '^-?[0-9]+$') AS BIGINT) AS dt,
       TRY_CAST((entry -> '$.temp.day')::VARCHAR AS DOUBLE) AS day_temp,
       TRY_CAST((entry -> '$.temp.min')::VARCHAR AS DOUBLE) AS min_temp,
       TRY_CAST((entry -> '$.temp.max')::VARCHAR AS DOUBLE) AS max_temp
FROM entries
