-- Primary key values held by more than one row, and NULL keys, per reference table.
SELECT 'world_area_codes' AS table_name, CAST(Wac AS VARCHAR) AS key_value, count(*) AS rows
FROM world_area_codes GROUP BY Wac HAVING Wac IS NULL OR count(*) > 1
UNION ALL
SELECT 'master_coordinates', CAST(AirportID AS VARCHAR), count(*)
FROM master_coordinates GROUP BY AirportID HAVING AirportID IS NULL OR count(*) > 1
UNION ALL
SELECT 'carrier_decode', UniqueCarrier, count(*)
FROM carrier_decode GROUP BY UniqueCarrier HAVING UniqueCarrier IS NULL OR count(*) > 1
