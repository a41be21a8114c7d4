-- Non-NULL child values with no parent value, per declared reference, with child row counts.
WITH f AS (SELECT * FROM {{flight_ingest_batch}} AS x)
SELECT 'airport_area' AS reference, CAST(AirportWac AS VARCHAR) AS value, count(*) AS rows
FROM master_coordinates WHERE AirportWac IS NOT NULL AND AirportWac NOT IN (SELECT Wac FROM world_area_codes WHERE Wac IS NOT NULL) GROUP BY 2
UNION ALL
SELECT 'carrier_area', CAST(WAC AS VARCHAR), count(*)
FROM carrier_decode WHERE WAC IS NOT NULL AND WAC NOT IN (SELECT Wac FROM world_area_codes WHERE Wac IS NOT NULL) GROUP BY 2
UNION ALL
SELECT 'flight_origin', CAST(OriginAirportID AS VARCHAR), count(*)
FROM f WHERE OriginAirportID IS NOT NULL AND OriginAirportID NOT IN (SELECT AirportID FROM master_coordinates WHERE AirportID IS NOT NULL) GROUP BY 2
UNION ALL
SELECT 'flight_dest', CAST(DestAirportID AS VARCHAR), count(*)
FROM f WHERE DestAirportID IS NOT NULL AND DestAirportID NOT IN (SELECT AirportID FROM master_coordinates WHERE AirportID IS NOT NULL) GROUP BY 2
UNION ALL
SELECT 'flight_carrier', Operating_Airline, count(*)
FROM f WHERE Operating_Airline IS NOT NULL AND Operating_Airline NOT IN (SELECT UniqueCarrier FROM carrier_decode WHERE UniqueCarrier IS NOT NULL) GROUP BY 2
UNION ALL
SELECT 'traffic_origin', CAST(OriginAirportID AS VARCHAR), count(*)
FROM t_100_carrier WHERE OriginAirportID IS NOT NULL AND OriginAirportID NOT IN (SELECT AirportID FROM master_coordinates WHERE AirportID IS NOT NULL) GROUP BY 2
UNION ALL
SELECT 'traffic_dest', CAST(DestAirportID AS VARCHAR), count(*)
FROM t_100_carrier WHERE DestAirportID IS NOT NULL AND DestAirportID NOT IN (SELECT AirportID FROM master_coordinates WHERE AirportID IS NOT NULL) GROUP BY 2
UNION ALL
SELECT 'traffic_carrier', UniqueCarrier, count(*)
FROM t_100_carrier WHERE UniqueCarrier IS NOT NULL AND UniqueCarrier NOT IN (SELECT UniqueCarrier FROM carrier_decode WHERE UniqueCarrier IS NOT NULL) GROUP BY 2
