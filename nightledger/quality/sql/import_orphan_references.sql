WITH
-- include delivered_cells
, ids AS (SELECT *, try_cast(fitting AS BIGINT) AS id FROM cells)
SELECT line_id, table_name, column_name, id AS missing_id
FROM ids child
ANTI JOIN (FROM ids WHERE is_key) owner ON owner.table_name = child.parent AND owner.id = child.id
WHERE parent IS NOT NULL AND id IS NOT NULL
