-- Staged lines with a value failing conversion, with the failing column names sorted.
WITH r AS (
  SELECT *,
    list_filter([
      CASE WHEN "ActualElapsedTime" IS NOT NULL AND NOT regexp_full_match("ActualElapsedTime", '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') OR TRY_CAST(regexp_extract("ActualElapsedTime", '^\s*([+-]?[0-9]+)', 1) AS INTEGER) IS NULL AND regexp_full_match("ActualElapsedTime", '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') THEN 'ActualElapsedTime' END,
      CASE WHEN "AirTime" IS NOT NULL AND NOT regexp_full_match("AirTime", '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') OR TRY_CAST(regexp_extract("AirTime", '^\s*([+-]?[0-9]+)', 1) AS INTEGER) IS NULL AND regexp_full_match("AirTime", '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') THEN 'AirTime' END,
      CASE WHEN "ArrTime" IS NOT NULL AND NOT regexp_full_match("ArrTime", '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') OR TRY_CAST(regexp_extract("ArrTime", '^\s*([+-]?[0-9]+)', 1) AS INTEGER) IS NULL AND regexp_full_match("ArrTime", '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') THEN 'ArrTime' END,
      CASE WHEN "CRSArrTime" IS NOT NULL AND NOT regexp_full_match("CRSArrTime", '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') OR TRY_CAST(regexp_extract("CRSArrTime", '^\s*([+-]?[0-9]+)', 1) AS INTEGER) IS NULL AND regexp_full_match("CRSArrTime", '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') THEN 'CRSArrTime' END,
      CASE WHEN "CRSDepTime" IS NOT NULL AND NOT regexp_full_match("CRSDepTime", '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') OR TRY_CAST(regexp_extract("CRSDepTime", '^\s*([+-]?[0-9]+)', 1) AS INTEGER) IS NULL AND regexp_full_match("CRSDepTime", '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') THEN 'CRSDepTime' END,
      CASE WHEN "CRSElapsedTime" IS NOT NULL AND NOT regexp_full_match("CRSElapsedTime", '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') OR TRY_CAST(regexp_extract("CRSElapsedTime", '^\s*([+-]?[0-9]+)', 1) AS INTEGER) IS NULL AND regexp_full_match("CRSElapsedTime", '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') THEN 'CRSElapsedTime' END,
      CASE WHEN "Cancelled" IS NOT NULL AND NOT regexp_full_match("Cancelled", '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') THEN 'Cancelled' END,
      CASE WHEN "CarrierDelay" IS NOT NULL AND NOT regexp_full_match("CarrierDelay", '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') OR TRY_CAST(regexp_extract("CarrierDelay", '^\s*([+-]?[0-9]+)', 1) AS INTEGER) IS NULL AND regexp_full_match("CarrierDelay", '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') THEN 'CarrierDelay' END,
      CASE WHEN "DayOfWeek" IS NOT NULL AND NOT regexp_full_match("DayOfWeek", '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') OR TRY_CAST(regexp_extract("DayOfWeek", '^\s*([+-]?[0-9]+)', 1) AS INTEGER) IS NULL AND regexp_full_match("DayOfWeek", '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') THEN 'DayOfWeek' END,
      CASE WHEN "DayofMonth" IS NOT NULL AND NOT regexp_full_match("DayofMonth", '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') OR TRY_CAST(regexp_extract("DayofMonth", '^\s*([+-]?[0-9]+)', 1) AS INTEGER) IS NULL AND regexp_full_match("DayofMonth", '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') THEN 'DayofMonth' END,
      CASE WHEN "DepTime" IS NOT NULL AND NOT regexp_full_match("DepTime", '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') OR TRY_CAST(regexp_extract("DepTime", '^\s*([+-]?[0-9]+)', 1) AS INTEGER) IS NULL AND regexp_full_match("DepTime", '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') THEN 'DepTime' END,
      CASE WHEN "DestAirportID" IS NOT NULL AND NOT regexp_full_match("DestAirportID", '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') OR TRY_CAST(regexp_extract("DestAirportID", '^\s*([+-]?[0-9]+)', 1) AS INTEGER) IS NULL AND regexp_full_match("DestAirportID", '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') THEN 'DestAirportID' END,
      CASE WHEN "Distance" IS NOT NULL AND NOT regexp_full_match("Distance", '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') OR TRY_CAST(regexp_extract("Distance", '^\s*([+-]?[0-9]+)', 1) AS INTEGER) IS NULL AND regexp_full_match("Distance", '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') THEN 'Distance' END,
      CASE WHEN CASE WHEN regexp_full_match(FlightDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                       THEN CAST(try_strptime(FlightDate, '%Y-%m-%d') AS DATE)
                     WHEN regexp_full_match(FlightDate, '[0-9]{8}')
                       THEN CAST(try_strptime(FlightDate, '%Y%m%d') AS DATE) END IS NULL THEN 'FlightDate' END,
      CASE WHEN "Flights" IS NOT NULL AND NOT regexp_full_match("Flights", '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') OR TRY_CAST(regexp_extract("Flights", '^\s*([+-]?[0-9]+)', 1) AS INTEGER) IS NULL AND regexp_full_match("Flights", '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') THEN 'Flights' END,
      CASE WHEN "LateAircraftDelay" IS NOT NULL AND NOT regexp_full_match("LateAircraftDelay", '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') OR TRY_CAST(regexp_extract("LateAircraftDelay", '^\s*([+-]?[0-9]+)', 1) AS INTEGER) IS NULL AND regexp_full_match("LateAircraftDelay", '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') THEN 'LateAircraftDelay' END,
      CASE WHEN "Month" IS NOT NULL AND NOT regexp_full_match("Month", '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') OR TRY_CAST(regexp_extract("Month", '^\s*([+-]?[0-9]+)', 1) AS INTEGER) IS NULL AND regexp_full_match("Month", '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') THEN 'Month' END,
      CASE WHEN "NASDelay" IS NOT NULL AND NOT regexp_full_match("NASDelay", '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') OR TRY_CAST(regexp_extract("NASDelay", '^\s*([+-]?[0-9]+)', 1) AS INTEGER) IS NULL AND regexp_full_match("NASDelay", '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') THEN 'NASDelay' END,
      CASE WHEN "OriginAirportID" IS NOT NULL AND NOT regexp_full_match("OriginAirportID", '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') OR TRY_CAST(regexp_extract("OriginAirportID", '^\s*([+-]?[0-9]+)', 1) AS INTEGER) IS NULL AND regexp_full_match("OriginAirportID", '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') THEN 'OriginAirportID' END,
      CASE WHEN "SecurityDelay" IS NOT NULL AND NOT regexp_full_match("SecurityDelay", '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') OR TRY_CAST(regexp_extract("SecurityDelay", '^\s*([+-]?[0-9]+)', 1) AS INTEGER) IS NULL AND regexp_full_match("SecurityDelay", '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') THEN 'SecurityDelay' END,
      CASE WHEN "WeatherDelay" IS NOT NULL AND NOT regexp_full_match("WeatherDelay", '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') OR TRY_CAST(regexp_extract("WeatherDelay", '^\s*([+-]?[0-9]+)', 1) AS INTEGER) IS NULL AND regexp_full_match("WeatherDelay", '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') THEN 'WeatherDelay' END,
      CASE WHEN "WheelsOff" IS NOT NULL AND NOT regexp_full_match("WheelsOff", '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') OR TRY_CAST(regexp_extract("WheelsOff", '^\s*([+-]?[0-9]+)', 1) AS INTEGER) IS NULL AND regexp_full_match("WheelsOff", '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') THEN 'WheelsOff' END,
      CASE WHEN "WheelsOn" IS NOT NULL AND NOT regexp_full_match("WheelsOn", '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') OR TRY_CAST(regexp_extract("WheelsOn", '^\s*([+-]?[0-9]+)', 1) AS INTEGER) IS NULL AND regexp_full_match("WheelsOn", '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') THEN 'WheelsOn' END,
      CASE WHEN "Year" IS NOT NULL AND NOT regexp_full_match("Year", '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') OR TRY_CAST(regexp_extract("Year", '^\s*([+-]?[0-9]+)', 1) AS INTEGER) IS NULL AND regexp_full_match("Year", '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') THEN 'Year' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM ontime_raw
)
SELECT src_file, Year, Month, DayofMonth, DayOfWeek, FlightDate, Marketing_Airline_Network,
       Flight_Number_Marketing_Airline, Operating_Airline, Tail_Number, OriginAirportID, Origin,
       DestAirportID, Dest, CRSDepTime, DepTime, DepDelay, WheelsOff, WheelsOn, CRSArrTime, ArrTime,
       ArrDelay, Cancelled, CRSElapsedTime, ActualElapsedTime, AirTime, Flights, Distance,
       CarrierDelay, WeatherDelay, NASDelay, SecurityDelay, LateAircraftDelay, reasons
FROM r
WHERE len(reasons) > 0
