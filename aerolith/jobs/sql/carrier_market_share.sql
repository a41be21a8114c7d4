-- Each carrier's passengers per month and its share of the month's passengers.
WITH m AS (
  SELECT Year, Month, UniqueCarrier, CAST(sum(Passengers) AS BIGINT) AS passengers
  FROM t_100_carrier GROUP BY 1, 2, 3
)
SELECT *, CAST(passengers AS DOUBLE) / NULLIF(sum(passengers) OVER (PARTITION BY Year, Month), 0) AS share
FROM m
