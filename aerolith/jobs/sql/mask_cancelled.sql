-- Converted times and delays, with actual times and delays blanked on cancelled flights.
WITH converted AS (
  SELECT src_file,
         coalesce(regexp_full_match(Cancelled, '\s*\+?0*1(\.0+)?\s*'), false) AS Cancelled,
         TRY_CAST(NULLIF(regexp_extract(COLUMNS(['CRSDepTime', 'DepTime', 'CRSArrTime', 'ArrTime',
             'WheelsOff', 'WheelsOn', 'ActualElapsedTime', 'AirTime', 'CarrierDelay',
             'WeatherDelay', 'NASDelay', 'SecurityDelay', 'LateAircraftDelay']),
             '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1), '') AS INTEGER)
  FROM ontime_raw
)
SELECT src_file, Cancelled, CRSDepTime,
       CASE WHEN NOT Cancelled THEN DepTime END AS DepTime,
       CRSArrTime,
       CASE WHEN NOT Cancelled THEN ArrTime END AS ArrTime,
       WheelsOff, WheelsOn,
       CASE WHEN NOT Cancelled THEN ActualElapsedTime END AS ActualElapsedTime,
       CASE WHEN NOT Cancelled THEN AirTime END AS AirTime,
       CASE WHEN NOT Cancelled THEN CarrierDelay END AS CarrierDelay,
       CASE WHEN NOT Cancelled THEN WeatherDelay END AS WeatherDelay,
       CASE WHEN NOT Cancelled THEN NASDelay END AS NASDelay,
       CASE WHEN NOT Cancelled THEN SecurityDelay END AS SecurityDelay,
       CASE WHEN NOT Cancelled THEN LateAircraftDelay END AS LateAircraftDelay
FROM converted
