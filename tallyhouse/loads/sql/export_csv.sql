SELECT id,
       concat(
           id, ',', strftime(created_at, '%Y-%m-%d %H:%M:%S.%f'), ',', score, ',', userid, ',',
           if(feedback = '' OR regexp_matches(feedback, '[,"\r\n]'),
              '"' || replace(feedback, '"', '""') || '"',
              feedback)
       ) AS csv_text
FROM nps
