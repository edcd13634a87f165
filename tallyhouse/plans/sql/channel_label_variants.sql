-- DuckDB lower-cases letter by letter, so Unicode's rules for dotted I and final sigma come first.
WITH prepared AS (
    SELECT *, regexp_replace(
        replace(channel, 'İ', 'i' || chr(775)), '(\p{Lu}|\p{Ll})Σ(\P{L}|$)', '\1ς\2', 'g'
    ) AS label
    FROM user_session_channel
), cleaned AS (
    SELECT userid, channel,
           nullif(nfc_normalize(lower(trim(label, ' '))), '') AS clean_channel,
           count(*) OVER (PARTITION BY channel) AS label_rows
    FROM prepared
)
SELECT clean_channel,
       count(DISTINCT channel) AS spellings,
       first(channel ORDER BY label_rows DESC, channel)
           FILTER (channel IS NOT NULL) AS main_spelling,
       count(*) AS session_rows,
       count(DISTINCT userid) AS unique_users
FROM cleaned
GROUP BY clean_channel
