-- Listed CSV files whose header lacks fact columns (all of them for an empty file), missing names sorted.
WITH f AS (
  SELECT file_path, header,
         list_transform(string_split(regexp_replace(header, '[\r\n]+$', ''), ','),
                        lambda x: regexp_replace(regexp_replace(x, '^"|"$', '', 'g'), '^\s+|\s+$', '', 'g')) AS names,
         ['FlightDate', 'Year', 'Month', 'DayofMonth', 'DayOfWeek', 'OriginAirportID',
          'DestAirportID', 'Operating_Airline', 'CRSDepTime', 'DepTime', 'CRSArrTime', 'ArrTime',
          'WheelsOff', 'WheelsOn', 'Cancelled', 'CRSElapsedTime', 'ActualElapsedTime', 'AirTime',
          'Flights', 'Distance', 'CarrierDelay', 'WeatherDelay', 'NASDelay', 'SecurityDelay',
          'LateAircraftDelay'] AS required
  FROM landing_files
  WHERE NOT is_dir AND regexp_extract(regexp_extract(file_path, '[^/]*$'), '\.([^.]*)$', 1) = 'csv'
    AND regexp_extract(file_path, '[^/]*$') LIKE '%.%'
)
SELECT file_path,
       CASE WHEN header IS NULL THEN list_sort(required)
            ELSE list_sort(list_filter(required, lambda r: NOT list_contains(names, r))) END AS missing
FROM f
WHERE header IS NULL OR len(list_filter(required, lambda r: NOT list_contains(names, r))) > 0
