-- Staged flight files a batch ingest loads: under /staging/, named OnTime_Reporting_*,
-- extension exactly csv, header holding all 25 fact columns.
WITH h AS (
  SELECT file_path, modified_at, regexp_extract(file_path, '[^/]*$') AS base,
         list_transform(string_split(regexp_replace(header, '[\r\n]+$', ''), ','),
                        lambda f: regexp_replace(regexp_replace(f, '^"|"$', '', 'g'), '^\s+|\s+$', '', 'g')) AS names
  FROM landing_files
  WHERE NOT is_dir AND header IS NOT NULL AND starts_with(file_path, '/staging/')
)
SELECT file_path, modified_at FROM h
WHERE starts_with(base, 'OnTime_Reporting_') AND base LIKE '%.%'
  AND regexp_extract(base, '\.([^.]*)$', 1) = 'csv'
  AND list_has_all(names, ['FlightDate', 'Year', 'Month', 'DayofMonth', 'DayOfWeek',
        'OriginAirportID', 'DestAirportID', 'Operating_Airline', 'CRSDepTime', 'DepTime',
        'CRSArrTime', 'ArrTime', 'WheelsOff', 'WheelsOn', 'Cancelled', 'CRSElapsedTime',
        'ActualElapsedTime', 'AirTime', 'Flights', 'Distance', 'CarrierDelay', 'WeatherDelay',
        'NASDelay', 'SecurityDelay', 'LateAircraftDelay'])
