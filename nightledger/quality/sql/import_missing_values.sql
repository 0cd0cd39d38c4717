WITH
-- include delivered_cells
SELECT table_name, column_name, count(line_id) AS lines_checked,
    count(line_id) FILTER (text IS NULL) AS null_count,
    min(line_id) FILTER (text IS NULL) AS first_line_id
FROM declared LEFT JOIN cells USING (table_name, column_name)
WHERE declared.required
GROUP BY ALL
