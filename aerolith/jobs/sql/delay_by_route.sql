-- Flights, delayed flights and mean delay minutes of delayed flights per directed route.
WITH r AS (
  SELECT OriginAirportID, DestAirportID,
         (CarrierDelay IS NOT NULL OR WeatherDelay IS NOT NULL OR NASDelay IS NOT NULL
          OR SecurityDelay IS NOT NULL OR LateAircraftDelay IS NOT NULL) AS delayed,
         coalesce(CarrierDelay, 0) + coalesce(WeatherDelay, 0) + coalesce(NASDelay, 0)
           + coalesce(SecurityDelay, 0) + coalesce(LateAircraftDelay, 0) AS total
  FROM {{clean_flights}} AS f
)
SELECT OriginAirportID, DestAirportID, count(*) AS flights,
       count(*) FILTER (WHERE delayed) AS delayed_flights,
       avg(CASE WHEN delayed THEN total END) AS avg_delay_minutes
FROM r
GROUP BY OriginAirportID, DestAirportID
