-- Staged lines with a value in any cause delay or in Cancelled; empty text is a value.
SELECT src_file, Year, Month, DayofMonth, DayOfWeek, FlightDate, Marketing_Airline_Network,
       Flight_Number_Marketing_Airline, Operating_Airline, Tail_Number, OriginAirportID, Origin,
       DestAirportID, Dest, CRSDepTime, DepTime, DepDelay, WheelsOff, WheelsOn, CRSArrTime, ArrTime,
       ArrDelay, Cancelled, CRSElapsedTime, ActualElapsedTime, AirTime, Flights, Distance,
       CarrierDelay, WeatherDelay, NASDelay, SecurityDelay, LateAircraftDelay
FROM ontime_raw
WHERE CarrierDelay IS NOT NULL OR WeatherDelay IS NOT NULL OR NASDelay IS NOT NULL
   OR SecurityDelay IS NOT NULL OR LateAircraftDelay IS NOT NULL OR Cancelled IS NOT NULL
