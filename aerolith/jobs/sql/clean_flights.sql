-- Typed fact rows: lines deduplicated per file on the raw text of the 25 fact
-- columns, then converted, with actual times and delays blanked on cancelled flights.
WITH distinct_lines AS (
  SELECT DISTINCT src_file, FlightDate, Year, Month, DayofMonth, DayOfWeek, OriginAirportID,
         DestAirportID, Operating_Airline, CRSDepTime, DepTime, CRSArrTime, ArrTime, WheelsOff,
         WheelsOn, Cancelled, CRSElapsedTime, ActualElapsedTime, AirTime, Flights, Distance,
         CarrierDelay, WeatherDelay, NASDelay, SecurityDelay, LateAircraftDelay
  FROM ontime_raw
), converted AS (
  SELECT
    CASE WHEN regexp_full_match(FlightDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           THEN CAST(try_strptime(FlightDate, '%Y-%m-%d') AS DATE)
         WHEN regexp_full_match(FlightDate, '[0-9]{8}')
           THEN CAST(try_strptime(FlightDate, '%Y%m%d') AS DATE) END AS FlightDate,
    Operating_Airline,
    coalesce(regexp_full_match(Cancelled, '\s*\+?0*1(\.0+)?\s*'), false) AS Cancelled,
    TRY_CAST(NULLIF(regexp_extract(COLUMNS(['Year', 'Month', 'DayofMonth', 'DayOfWeek',
        'OriginAirportID', 'DestAirportID', 'CRSDepTime', 'DepTime', 'CRSArrTime', 'ArrTime',
        'WheelsOff', 'WheelsOn', 'CRSElapsedTime', 'ActualElapsedTime', 'AirTime', 'Flights',
        'Distance', 'CarrierDelay', 'WeatherDelay', 'NASDelay', 'SecurityDelay',
        'LateAircraftDelay']), '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1), '') AS INTEGER)
  FROM distinct_lines
)
SELECT FlightDate, Year, Month, DayofMonth, DayOfWeek, OriginAirportID, DestAirportID,
       Operating_Airline, CRSDepTime,
       CASE WHEN NOT Cancelled THEN DepTime END AS DepTime,
       CRSArrTime,
       CASE WHEN NOT Cancelled THEN ArrTime END AS ArrTime,
       WheelsOff, WheelsOn, Cancelled, CRSElapsedTime,
       CASE WHEN NOT Cancelled THEN ActualElapsedTime END AS ActualElapsedTime,
       CASE WHEN NOT Cancelled THEN AirTime END AS AirTime,
       Flights, Distance,
       CASE WHEN NOT Cancelled THEN CarrierDelay END AS CarrierDelay,
       CASE WHEN NOT Cancelled THEN WeatherDelay END AS WeatherDelay,
       CASE WHEN NOT Cancelled THEN NASDelay END AS NASDelay,
       CASE WHEN NOT Cancelled THEN SecurityDelay END AS SecurityDelay,
       CASE WHEN NOT Cancelled THEN LateAircraftDelay END AS LateAircraftDelay
FROM converted
