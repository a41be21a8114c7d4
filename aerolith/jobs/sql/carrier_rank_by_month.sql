-- Dense rank of carriers within each month by delay minutes per flight, worst first.
WITH m AS (
  SELECT CAST(year(FlightDate) AS INTEGER) AS year, CAST(month(FlightDate) AS INTEGER) AS month,
         Operating_Airline, count(*) AS flights,
         CAST(sum(coalesce(CarrierDelay, 0) + coalesce(WeatherDelay, 0) + coalesce(NASDelay, 0)
                  + coalesce(SecurityDelay, 0) + coalesce(LateAircraftDelay, 0)) AS DOUBLE)
           / count(*) AS delay_per_flight
  FROM {{clean_flights}} AS f
  WHERE FlightDate IS NOT NULL AND Operating_Airline IS NOT NULL
  GROUP BY 1, 2, 3
)
SELECT year, month, Operating_Airline, flights, delay_per_flight,
       CAST(dense_rank() OVER (PARTITION BY year, month ORDER BY delay_per_flight DESC)
            AS INTEGER) AS rank
FROM m
