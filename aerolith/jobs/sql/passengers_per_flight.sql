-- Passengers per operated flight for each month, route and carrier present in both sources.
WITH p AS (
  SELECT Year AS year, Month AS month, OriginAirportID, DestAirportID, UniqueCarrier AS carrier,
         CAST(sum(Passengers) AS BIGINT) AS passengers
  FROM t_100_carrier GROUP BY 1, 2, 3, 4, 5
), f AS (
  SELECT CAST(year(FlightDate) AS INTEGER) AS year, CAST(month(FlightDate) AS INTEGER) AS month,
         OriginAirportID, DestAirportID, Operating_Airline AS carrier, count(*) AS flights
  FROM {{clean_flights}} AS x
  WHERE NOT Cancelled AND FlightDate IS NOT NULL
  GROUP BY 1, 2, 3, 4, 5
)
SELECT p.year, p.month, p.OriginAirportID, p.DestAirportID, p.carrier, p.passengers, f.flights,
       CAST(p.passengers AS DOUBLE) / f.flights AS passengers_per_flight
FROM p JOIN f USING (year, month, OriginAirportID, DestAirportID, carrier)
WHERE f.flights > 0
