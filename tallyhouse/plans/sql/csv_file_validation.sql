SELECT delivered_on, file_id,
       count(*) FILTER (kind = 'empty') AS empty_lines,
       count(*) FILTER (kind = 'good') AS good_lines,
       count(*) FILTER (kind = 'bad') AS bad_lines,
       min(line_no) FILTER (kind = 'bad') AS first_bad_line,
       delivered_on IN (SELECT delivered_on FROM ${accepted_deliveries}) AS delivery_ok
FROM ${delivered_lines}
GROUP BY delivered_on, file_id
