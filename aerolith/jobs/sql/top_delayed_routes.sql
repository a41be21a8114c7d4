-- The ten routes with the most delay minutes, ties by origin then destination.
WITH r AS (
  SELECT OriginAirportID, DestAirportID,
         CAST(sum(coalesce(CarrierDelay, 0) + coalesce(WeatherDelay, 0) + coalesce(NASDelay, 0)
                  + coalesce(SecurityDelay, 0) + coalesce(LateAircraftDelay, 0)) AS BIGINT)
           AS delay_minutes,
         count(*) AS flights
  FROM {{clean_flights}} AS f
  WHERE OriginAirportID IS NOT NULL AND DestAirportID IS NOT NULL
  GROUP BY 1, 2
)
SELECT CAST(row_number() OVER (ORDER BY delay_minutes DESC, OriginAirportID, DestAirportID)
            AS INTEGER) AS rank,
       OriginAirportID, DestAirportID, delay_minutes, flights
FROM r
QUALIFY rank <= 10
