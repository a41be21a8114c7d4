-- Input, loaded, superseded and rejected rows of each warehouse table, where rejection passes on to referring rows.
WITH areas AS (SELECT DISTINCT Wac FROM world_area_codes),
airports AS (
  SELECT AirportID, AirportWac IS NULL OR AirportWac IN (SELECT Wac FROM areas) AS fits
  FROM {{latest_airport_versions}} AS x
), carriers AS (
  SELECT UniqueCarrier, WAC IS NULL OR WAC IN (SELECT Wac FROM areas) AS fits
  FROM carrier_decode
  QUALIFY row_number() OVER (PARTITION BY UniqueCarrier ORDER BY UniqCarrierEntity NULLS LAST, WAC) = 1
), moves AS (
  SELECT 'on_time_performance' AS table_name, OriginAirportID AS origin, DestAirportID AS dest, Operating_Airline AS carrier
  FROM {{flight_ingest_batch}} AS x
  UNION ALL SELECT 't_100_carrier', OriginAirportID, DestAirportID, UniqueCarrier FROM t_100_carrier
), checked AS (
  SELECT table_name,
         (origin IS NULL OR origin IN (SELECT AirportID FROM airports WHERE fits))
         AND (dest IS NULL OR dest IN (SELECT AirportID FROM airports WHERE fits))
         AND (carrier IS NULL OR carrier IN (SELECT UniqueCarrier FROM carriers WHERE fits)) AS fits
  FROM moves
), counted AS (
  SELECT 'world_area_codes' AS table_name, (SELECT count(*) FROM world_area_codes) AS input_rows,
         count(*) AS loaded_rows, 0 AS rejected_rows FROM areas
  UNION ALL SELECT 'master_coordinates', (SELECT count(*) FROM master_coordinates), count(*) FILTER (fits), count(*) FILTER (NOT fits) FROM airports
  UNION ALL SELECT 'carrier_decode', (SELECT count(*) FROM carrier_decode), count(*) FILTER (fits), count(*) FILTER (NOT fits) FROM carriers
  UNION ALL SELECT n.table_name, count(c.table_name), count(*) FILTER (fits), count(*) FILTER (NOT fits)
  FROM (VALUES ('on_time_performance'), ('t_100_carrier')) AS n(table_name) LEFT JOIN checked AS c USING (table_name) GROUP BY 1
)
SELECT table_name, input_rows, loaded_rows, input_rows - loaded_rows - rejected_rows AS superseded_rows, rejected_rows
FROM counted
