WITH
-- include delivered_cells
SELECT line_id, table_name, column_name, text AS filled_value, defaulted
FROM cells
WHERE fallback IS NOT NULL
