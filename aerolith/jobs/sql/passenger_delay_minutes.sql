-- Minutes that passengers lost to each cause: passengers times the cause's minutes per flight.
WITH p AS (
  SELECT Year AS year, Month AS month, OriginAirportID, DestAirportID, UniqueCarrier AS carrier, passengers
  FROM {{route_traffic_monthly}} AS t
), f AS (
  SELECT CAST(year(FlightDate) AS INTEGER) AS year, CAST(month(FlightDate) AS INTEGER) AS month,
         OriginAirportID, DestAirportID, Operating_Airline AS carrier, count(*) AS flights,
         sum(CarrierDelay) AS c, sum(WeatherDelay) AS w, sum(NASDelay) AS n, sum(SecurityDelay) AS s,
         sum(LateAircraftDelay) AS l
  FROM {{clean_flights}} AS x WHERE NOT Cancelled GROUP BY 1, 2, 3, 4, 5
)
SELECT year, month, carrier, CAST(sum(passengers) AS BIGINT) AS passengers,
       coalesce(sum(passengers * (c / flights)), 0.0) AS CarrierMinutes,
       coalesce(sum(passengers * (w / flights)), 0.0) AS WeatherMinutes,
       coalesce(sum(passengers * (n / flights)), 0.0) AS NASMinutes,
       coalesce(sum(passengers * (s / flights)), 0.0) AS SecurityMinutes,
       coalesce(sum(passengers * (l / flights)), 0.0) AS LateAircraftMinutes
FROM p JOIN f USING (year, month, OriginAirportID, DestAirportID, carrier)
GROUP BY year, month, carrier
