-- The delivered lines, each classed and split at its comma.
SELECT *,
       CASE WHEN line_no = 1 THEN 'header'
            WHEN line = '' THEN 'empty'
            WHEN len(string_split(line, ',')) = 2 THEN 'good'
            ELSE 'bad' END AS kind,
       split_part(line, ',', 1) AS given_name,
       split_part(line, ',', 2) AS gender
FROM name_gender_lines
