WITH
-- include delivered_cells
SELECT * FROM breaches
