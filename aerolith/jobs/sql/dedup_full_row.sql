-- Each distinct staged line once, all columns compared, source file included.
SELECT DISTINCT src_file, Year, Month, DayofMonth, DayOfWeek, FlightDate, Marketing_Airline_Network,
       Flight_Number_Marketing_Airline, Operating_Airline, Tail_Number, OriginAirportID, Origin,
       DestAirportID, Dest, CRSDepTime, DepTime, DepDelay, WheelsOff, WheelsOn, CRSArrTime, ArrTime,
       ArrDelay, Cancelled, CRSElapsedTime, ActualElapsedTime, AirTime, Flights, Distance,
       CarrierDelay, WeatherDelay, NASDelay, SecurityDelay, LateAircraftDelay
FROM ontime_raw
