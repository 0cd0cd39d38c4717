WITH
-- include delivered_cells
SELECT line_id, table_name, column_name, problem, length(text) AS value_length
FROM cells
WHERE problem IS NOT NULL
