-- include delivered_cells
-- Common table: each line of the nine tables with its own fault and its texts by column.
, judged AS MATERIALIZED (
    SELECT line_id, table_name, file_name, texts,
        CASE WHEN texts IS NULL THEN 'malformed'
            WHEN misfit THEN 'bad_type'
            WHEN lacking THEN 'missing'
            WHEN line_id IN (SELECT line_id FROM breaches) THEN 'bad_value' END AS fault
    FROM import_lines
    JOIN declared_tables USING (table_name)
    LEFT JOIN (
        SELECT line_id, map_from_entries(list((column_name, text))) AS texts,
            bool_or(problem IS NOT NULL) AS misfit, bool_or(required AND text IS NULL) AS lacking
        FROM cells
        GROUP BY line_id
    ) USING (line_id)
)
