-- Eligible flights where, for each flight key, only rows of the latest delivering file remain.
WITH e AS (
  SELECT * FROM {{_eligible_files}} AS x
), d AS (
  SELECT DISTINCT src_file, Marketing_Airline_Network, Flight_Number_Marketing_Airline, FlightDate,
         Year, Month, DayofMonth, DayOfWeek, OriginAirportID, DestAirportID, Operating_Airline,
         CRSDepTime, DepTime, CRSArrTime, ArrTime, WheelsOff, WheelsOn, Cancelled, CRSElapsedTime,
         ActualElapsedTime, AirTime, Flights, Distance, CarrierDelay, WeatherDelay, NASDelay,
         SecurityDelay, LateAircraftDelay
  FROM ontime_raw
  WHERE src_file IN (SELECT file_path FROM e)
), c AS (
  SELECT src_file, Marketing_Airline_Network,
    CASE WHEN regexp_full_match(FlightDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           THEN CAST(try_strptime(FlightDate, '%Y-%m-%d') AS DATE)
         WHEN regexp_full_match(FlightDate, '[0-9]{8}')
           THEN CAST(try_strptime(FlightDate, '%Y%m%d') AS DATE) END AS FlightDate,
    Operating_Airline,
    coalesce(regexp_full_match(Cancelled, '\s*\+?0*1(\.0+)?\s*'), false) AS Cancelled,
    TRY_CAST(NULLIF(regexp_extract(COLUMNS(['Flight_Number_Marketing_Airline', 'Year', 'Month',
        'DayofMonth', 'DayOfWeek', 'OriginAirportID', 'DestAirportID', 'CRSDepTime', 'DepTime',
        'CRSArrTime', 'ArrTime', 'WheelsOff', 'WheelsOn', 'CRSElapsedTime', 'ActualElapsedTime',
        'AirTime', 'Flights', 'Distance', 'CarrierDelay', 'WeatherDelay', 'NASDelay',
        'SecurityDelay', 'LateAircraftDelay']), '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1), '') AS INTEGER)
  FROM d
), r AS (
  SELECT c.*, e.modified_at,
         FlightDate IS NOT NULL AND Marketing_Airline_Network IS NOT NULL
           AND Flight_Number_Marketing_Airline IS NOT NULL AND OriginAirportID IS NOT NULL AS keyed
  FROM c JOIN e ON c.src_file = e.file_path
), w AS (
  SELECT *, max((modified_at, src_file)) OVER (
           PARTITION BY FlightDate, Marketing_Airline_Network, Flight_Number_Marketing_Airline,
                        OriginAirportID) AS latest
  FROM r
)
SELECT src_file, Marketing_Airline_Network, Flight_Number_Marketing_Airline, FlightDate, Year,
       Month, DayofMonth, DayOfWeek, OriginAirportID, DestAirportID, Operating_Airline, CRSDepTime,
       CASE WHEN NOT Cancelled THEN DepTime END AS DepTime, CRSArrTime,
       CASE WHEN NOT Cancelled THEN ArrTime END AS ArrTime, WheelsOff, WheelsOn, Cancelled,
       CRSElapsedTime,
       CASE WHEN NOT Cancelled THEN ActualElapsedTime END AS ActualElapsedTime,
       CASE WHEN NOT Cancelled THEN AirTime END AS AirTime, Flights, Distance,
       CASE WHEN NOT Cancelled THEN CarrierDelay END AS CarrierDelay,
       CASE WHEN NOT Cancelled THEN WeatherDelay END AS WeatherDelay,
       CASE WHEN NOT Cancelled THEN NASDelay END AS NASDelay,
       CASE WHEN NOT Cancelled THEN SecurityDelay END AS SecurityDelay,
       CASE WHEN NOT Cancelled THEN LateAircraftDelay END AS LateAircraftDelay
FROM w
WHERE NOT keyed OR (modified_at, src_file) = latest
