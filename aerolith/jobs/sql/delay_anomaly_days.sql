-- Airport days whose delay per flight is at least three deviations above the airport's mean.
WITH d AS (
  SELECT OriginAirportID, FlightDate, count(*) AS flights,
         CAST(sum(coalesce(CarrierDelay, 0) + coalesce(WeatherDelay, 0) + coalesce(NASDelay, 0)
                  + coalesce(SecurityDelay, 0) + coalesce(LateAircraftDelay, 0)) AS DOUBLE)
           / count(*) AS delay_per_flight
  FROM {{clean_flights}} AS f
  WHERE FlightDate IS NOT NULL AND OriginAirportID IS NOT NULL
  GROUP BY 1, 2
), s AS (
  SELECT *, count(*) OVER w AS n_days, avg(delay_per_flight) OVER w AS mean,
         stddev_pop(delay_per_flight) OVER w AS sd
  FROM d
  WINDOW w AS (PARTITION BY OriginAirportID)
)
SELECT OriginAirportID, FlightDate, flights, delay_per_flight,
       (delay_per_flight - mean) / sd AS z
FROM s
WHERE n_days >= 30 AND sd > 0 AND (delay_per_flight - mean) / sd >= 3
