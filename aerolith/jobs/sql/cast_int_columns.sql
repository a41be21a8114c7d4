-- The 22 numeric fact columns of every line converted to int, fractions truncated.
WITH converted AS (
  SELECT src_file,
         TRY_CAST(NULLIF(regexp_extract(COLUMNS(['Year', 'Month', 'DayofMonth', 'DayOfWeek',
             'OriginAirportID', 'DestAirportID', 'CRSDepTime', 'DepTime', 'CRSArrTime', 'ArrTime',
             'WheelsOff', 'WheelsOn', 'CRSElapsedTime', 'ActualElapsedTime', 'AirTime', 'Flights',
             'Distance', 'CarrierDelay', 'WeatherDelay', 'NASDelay', 'SecurityDelay',
             'LateAircraftDelay']), '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1), '') AS INTEGER)
  FROM ontime_raw
)
SELECT src_file, Year, Month, DayofMonth, DayOfWeek, OriginAirportID, DestAirportID, CRSDepTime,
       DepTime, CRSArrTime, ArrTime, WheelsOff, WheelsOn, CRSElapsedTime, ActualElapsedTime,
       AirTime, Flights, Distance, CarrierDelay, WeatherDelay, NASDelay, SecurityDelay,
       LateAircraftDelay
FROM converted
