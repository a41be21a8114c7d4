-- Rows written to each typed reference table: every input row, repeats included.
SELECT 'world_area_codes' AS table_name, count(*) AS rows FROM world_area_codes
UNION ALL SELECT 'master_coordinates', count(*) FROM master_coordinates
UNION ALL SELECT 'carrier_decode', count(*) FROM carrier_decode
