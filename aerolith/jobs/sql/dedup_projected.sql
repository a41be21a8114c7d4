-- One line per source file and distinct raw text of the 25 fact columns.
SELECT DISTINCT src_file, FlightDate, Year, Month, DayofMonth, DayOfWeek, OriginAirportID,
       DestAirportID, Operating_Airline, CRSDepTime, DepTime, CRSArrTime, ArrTime, WheelsOff,
       WheelsOn, Cancelled, CRSElapsedTime, ActualElapsedTime, AirTime, Flights, Distance,
       CarrierDelay, WeatherDelay, NASDelay, SecurityDelay, LateAircraftDelay
FROM ontime_raw
