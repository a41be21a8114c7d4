-- Lines of listed files matching /staging/OnTime_Reporting_*.csv, source file first.
SELECT src_file, Year, Month, DayofMonth, DayOfWeek, FlightDate, Marketing_Airline_Network,
       Flight_Number_Marketing_Airline, Operating_Airline, Tail_Number, OriginAirportID, Origin,
       DestAirportID, Dest, CRSDepTime, DepTime, DepDelay, WheelsOff, WheelsOn, CRSArrTime, ArrTime,
       ArrDelay, Cancelled, CRSElapsedTime, ActualElapsedTime, AirTime, Flights, Distance,
       CarrierDelay, WeatherDelay, NASDelay, SecurityDelay, LateAircraftDelay
FROM ontime_raw
WHERE src_file IN (SELECT file_path FROM landing_files
                   WHERE NOT is_dir AND regexp_full_match(file_path, '/staging/OnTime_Reporting_[^/]*\.csv'))
