WITH
-- include judged_lines
SELECT table_name, file_name, count(*) AS line_count, count(fault) AS bad_lines,
    min(line_id) FILTER (fault IS NOT NULL) AS first_bad_line_id,
    arg_min(fault, line_id) AS first_fault, count(fault) = 0 AS accepted
FROM judged
GROUP BY ALL
