WITH
-- include delivered_cells
SELECT email.text AS email, count(*) AS line_count,
    count(DISTINCT try_cast(id.fitting AS BIGINT)) AS guest_count, min(line_id) AS first_line_id
FROM cells email JOIN cells id USING (line_id)
WHERE email.column_name = 'email' AND email.text IS NOT NULL AND id.is_key
GROUP BY ALL
HAVING line_count > 1
