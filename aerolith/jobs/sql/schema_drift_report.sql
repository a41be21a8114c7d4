-- Each header against the 32 expected raw names: missing, extra, padded, reordered, trailing comma.
WITH h AS (
  SELECT file_path,
         list_transform(string_split(regexp_replace(header, '[\r\n]+$', ''), ','),
                        lambda f: regexp_replace(f, '^"|"$', '', 'g')) AS fields
  FROM landing_files
  WHERE header IS NOT NULL
), n AS (
  SELECT file_path, fields,
         list_transform(fields, lambda f: regexp_replace(f, '^\s+|\s+$', '', 'g')) AS names,
         ['Year', 'Month', 'DayofMonth', 'DayOfWeek', 'FlightDate', 'Marketing_Airline_Network',
          'Flight_Number_Marketing_Airline', 'Operating_Airline', 'Tail_Number', 'OriginAirportID',
          'Origin', 'DestAirportID', 'Dest', 'CRSDepTime', 'DepTime', 'DepDelay', 'WheelsOff',
          'WheelsOn', 'CRSArrTime', 'ArrTime', 'ArrDelay', 'Cancelled', 'CRSElapsedTime',
          'ActualElapsedTime', 'AirTime', 'Flights', 'Distance', 'CarrierDelay', 'WeatherDelay',
          'NASDelay', 'SecurityDelay', 'LateAircraftDelay'] AS expected
  FROM h
)
SELECT file_path,
       list_sort(list_filter(expected, lambda x: NOT list_contains(names, x))) AS missing,
       list_sort(list_distinct(list_filter(names, lambda x: x <> '' AND NOT list_contains(expected, x)))) AS extra,
       len(list_filter(fields, lambda f: f <> regexp_replace(f, '^\s+|\s+$', '', 'g'))) > 0 AS padded,
       list_filter(names, lambda x: list_contains(expected, x))
         <> list_filter(expected, lambda x: list_contains(names, x)) AS reordered,
       names[-1] = '' AS trailing_comma
FROM n
