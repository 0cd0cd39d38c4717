WITH
-- include loaded_lines
SELECT table_name, load_step::BIGINT AS load_step, count(line_id) AS lines_read,
    count(line_id) - count(reason) AS rows_loaded, count(reason) AS rows_rejected
FROM declared_tables LEFT JOIN outcomes USING (table_name)
GROUP BY ALL
