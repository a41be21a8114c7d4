-- The 17 exploration columns of every staged line, raw.
SELECT Year, Month, DayofMonth, DayOfWeek, FlightDate, Marketing_Airline_Network,
       Flight_Number_Marketing_Airline, Origin, Dest, DepDelay, ArrDelay, Cancelled,
       CarrierDelay, WeatherDelay, NASDelay, SecurityDelay, LateAircraftDelay
FROM ontime_raw
