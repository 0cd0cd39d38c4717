WITH
-- include delivered_cells
-- Materialized, or DuckDB groups by the text under the cast and tells '3' from '+3'.
, line_keys AS MATERIALIZED (
    SELECT table_name, line_id, csv_line, try_cast(fitting AS BIGINT) AS key_value
    FROM cells
    WHERE is_key
)
SELECT table_name, key_value, count(*) AS line_count,
    count(DISTINCT csv_line) AS distinct_lines, min(line_id) AS first_line_id
FROM line_keys
GROUP BY ALL
HAVING key_value IS NULL OR line_count > 1
