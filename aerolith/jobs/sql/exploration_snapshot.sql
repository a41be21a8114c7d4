-- The 17 exploration columns of lines of files matching /staging/OnTime_Reporting_*.csv.
SELECT Year, Month, DayofMonth, DayOfWeek, FlightDate, Marketing_Airline_Network,
       Flight_Number_Marketing_Airline, Origin, Dest, DepDelay, ArrDelay, Cancelled,
       CarrierDelay, WeatherDelay, NASDelay, SecurityDelay, LateAircraftDelay
FROM ontime_raw
WHERE src_file IN (SELECT file_path FROM landing_files
                   WHERE NOT is_dir AND regexp_full_match(file_path, '/staging/OnTime_Reporting_[^/]*\.csv'))
