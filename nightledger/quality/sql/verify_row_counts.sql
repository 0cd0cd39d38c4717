WITH
-- include declared_columns
, files AS (
    SELECT table_name, file_name, count(*) AS received, max(declared_rows) AS expected
    FROM import_lines
    GROUP BY ALL
)
SELECT table_name, count(file_name) AS file_count,
    coalesce(sum(received), 0)::BIGINT AS received_rows,
    coalesce(sum(expected), 0)::BIGINT AS expected_rows,
    file_count - count(expected) AS undeclared_files,
    count(*) FILTER (received != expected) AS mismatched_files,
    file_count > 0 AND undeclared_files + mismatched_files = 0 AS verified
FROM declared_tables LEFT JOIN files USING (table_name)
GROUP BY table_name
