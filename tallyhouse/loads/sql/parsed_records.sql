-- Every non-empty archived record with its typed values and its first fault, if it has one.
WITH split AS (
    SELECT file_id, record_no,
           '("(?:[^"]|"")*"|[^",]*)' AS field,
           regexp_full_match(csv_text, field || '(?:,' || field || ')*') AS well_quoted,
           list_transform(
               regexp_extract_all(csv_text || ',', field || ',', 1),
               lambda f: if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), nullif(f, ''))
           ) AS v
    FROM nps_staged_csv
    WHERE csv_text <> ''
), typed AS (
    SELECT *,
           TRY_CAST(regexp_extract(v[1], '^-?[0-9]+$') AS BIGINT) AS id,
           TRY_CAST(regexp_extract(
               if(starts_with(v[2], '0000'), '', v[2]),
               '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?$'
           ) AS TIMESTAMP) AS created_at,
           TRY_CAST(regexp_extract(v[3], '^-?[0-9]+$') AS INTEGER) AS score,
           TRY_CAST(regexp_extract(v[4], '^-?[0-9]+$') AS BIGINT) AS userid
    FROM split
)
SELECT file_id, record_no, id, created_at, score, userid, v[5] AS feedback,
       CASE WHEN NOT well_quoted THEN 'quoting'
            WHEN len(v) <> 5 THEN 'field_count'
            WHEN v[1] IS NOT NULL AND id IS NULL THEN 'id'
            WHEN v[2] IS NOT NULL AND created_at IS NULL THEN 'created_at'
            WHEN v[3] IS NOT NULL AND score IS NULL THEN 'score'
            WHEN v[4] IS NOT NULL AND userid IS NULL THEN 'userid' END AS reason
FROM typed
