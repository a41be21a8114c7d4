-- Raw flight date text beside the calendar day it names, or NULL.
SELECT src_file, FlightDate AS FlightDate_raw,
       CASE WHEN regexp_full_match(FlightDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(FlightDate, '%Y-%m-%d') AS DATE)
            WHEN regexp_full_match(FlightDate, '[0-9]{8}')
              THEN CAST(try_strptime(FlightDate, '%Y%m%d') AS DATE) END AS FlightDate
FROM ontime_raw
