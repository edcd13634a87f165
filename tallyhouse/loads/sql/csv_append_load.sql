WITH lines AS (
    SELECT file_id, if(line_no = 1 AND starts_with(line, chr(65279)), line[2:], line) AS text
    FROM name_gender_lines
)
SELECT given_name, gender FROM name_gender
UNION ALL
SELECT split_part(text, ',', 1), split_part(text, ',', 2)
FROM lines
WHERE text <> ''
QUALIFY bool_and(len(string_split(text, ',')) = 2) OVER (PARTITION BY file_id)
