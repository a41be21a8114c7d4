-- Source file and the 25 raw fact columns of lines whose file header holds all 25.
WITH h AS (
  SELECT file_path,
         list_transform(string_split(regexp_replace(header, '[\r\n]+$', ''), ','),
                        lambda f: regexp_replace(regexp_replace(f, '^"|"$', '', 'g'), '^\s+|\s+$', '', 'g')) AS names
  FROM landing_files
  WHERE header IS NOT NULL
), complete AS (
  SELECT file_path FROM h
  WHERE list_has_all(names, ['FlightDate', 'Year', 'Month', 'DayofMonth', 'DayOfWeek',
        'OriginAirportID', 'DestAirportID', 'Operating_Airline', 'CRSDepTime', 'DepTime',
        'CRSArrTime', 'ArrTime', 'WheelsOff', 'WheelsOn', 'Cancelled', 'CRSElapsedTime',
        'ActualElapsedTime', 'AirTime', 'Flights', 'Distance', 'CarrierDelay', 'WeatherDelay',
        'NASDelay', 'SecurityDelay', 'LateAircraftDelay'])
)
SELECT src_file, FlightDate, Year, Month, DayofMonth, DayOfWeek, OriginAirportID,
       DestAirportID, Operating_Airline, CRSDepTime, DepTime, CRSArrTime, ArrTime, WheelsOff,
       WheelsOn, Cancelled, CRSElapsedTime, ActualElapsedTime, AirTime, Flights, Distance,
       CarrierDelay, WeatherDelay, NASDelay, SecurityDelay, LateAircraftDelay
FROM ontime_raw
WHERE src_file IN (SELECT file_path FROM complete)
