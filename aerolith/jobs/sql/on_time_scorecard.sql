-- Flights, cancellations, arrivals and arrivals under 15 minutes late, by four dimensions.
WITH areas AS (
  SELECT Wac, max_by({'name': WacName}, (IsLatest, WacSeqID2)).name AS name
  FROM world_area_codes GROUP BY Wac
), lines AS (
  SELECT Operating_Airline AS carrier,
         coalesce(regexp_full_match(Cancelled, '\s*\+?0*1(\.0+)?\s*'), false) AS gone,
         TRY_CAST(NULLIF(regexp_extract(COLUMNS(['DepTime', 'ArrDelay', 'OriginAirportID']),
             '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1), '') AS INTEGER)
  FROM {{dedup_full_row}} AS x
), placed AS (
  SELECT l.*, a.name AS area, CASE WHEN NOT gone THEN CAST(trunc(DepTime / 100) AS INTEGER) END AS hour
  FROM lines AS l
  LEFT JOIN {{latest_airport_versions}} AS p ON p.AirportID = l.OriginAirportID
  LEFT JOIN areas AS a ON a.Wac = p.AirportWac
), stacked AS (
  SELECT 'all' AS dimension, CAST(NULL AS VARCHAR) AS value, * FROM placed
  UNION ALL SELECT 'carrier', carrier, * FROM placed
  UNION ALL SELECT 'hour', CAST(hour AS VARCHAR), * FROM placed
  UNION ALL SELECT 'area', area, * FROM placed
)
SELECT dimension, value, count(*) AS flights, count(*) FILTER (gone) AS cancelled,
       count(*) FILTER (NOT gone AND ArrDelay IS NOT NULL) AS arrived,
       count(*) FILTER (NOT gone AND ArrDelay < 15) AS on_time,
       on_time / nullif(arrived, 0) AS on_time_share
FROM stacked GROUP BY dimension, value
