-- The exploration rows as saved in the snapshot table on first creation.
SELECT Year, Month, DayofMonth, DayOfWeek, FlightDate, Marketing_Airline_Network,
       Flight_Number_Marketing_Airline, Origin, Dest, DepDelay, ArrDelay, Cancelled,
       CarrierDelay, WeatherDelay, NASDelay, SecurityDelay, LateAircraftDelay
FROM ontime_raw
