-- Trailing seven-day flights and delay minutes per origin airport and flight day.
WITH d AS (
  SELECT OriginAirportID, FlightDate, count(*) AS flights,
         sum(coalesce(CarrierDelay, 0) + coalesce(WeatherDelay, 0) + coalesce(NASDelay, 0)
             + coalesce(SecurityDelay, 0) + coalesce(LateAircraftDelay, 0)) AS minutes
  FROM {{clean_flights}} AS f
  WHERE FlightDate IS NOT NULL AND OriginAirportID IS NOT NULL
  GROUP BY 1, 2
)
SELECT a.OriginAirportID, a.FlightDate, CAST(sum(b.flights) AS BIGINT) AS flights_7d,
       CAST(sum(b.minutes) AS BIGINT) AS delay_minutes_7d
FROM d AS a JOIN d AS b
  ON a.OriginAirportID = b.OriginAirportID
 AND b.FlightDate BETWEEN a.FlightDate - INTERVAL 6 DAY AND a.FlightDate
GROUP BY 1, 2
