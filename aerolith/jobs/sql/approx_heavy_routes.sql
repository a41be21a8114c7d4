-- Routes carrying at least one percent of all flights with both airports known, with their counts.
WITH r AS (
  SELECT OriginAirportID, DestAirportID, count(*) AS flights_estimate
  FROM {{clean_flights}} AS f
  WHERE OriginAirportID IS NOT NULL AND DestAirportID IS NOT NULL
  GROUP BY 1, 2
)
SELECT * FROM r WHERE flights_estimate >= 0.01 * (SELECT sum(flights_estimate) FROM r)
