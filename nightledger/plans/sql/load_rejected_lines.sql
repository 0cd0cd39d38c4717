WITH
-- include loaded_lines
SELECT * FROM outcomes WHERE reason IS NOT NULL
