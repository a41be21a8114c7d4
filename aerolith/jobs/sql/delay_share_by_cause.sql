-- Total minutes of each cause and its share of all cause minutes.
WITH t AS (
  SELECT sum(CarrierDelay) AS c1, sum(WeatherDelay) AS c2, sum(NASDelay) AS c3,
         sum(SecurityDelay) AS c4, sum(LateAircraftDelay) AS c5
  FROM {{clean_flights}} AS f
), causes AS (
  SELECT 'CarrierDelay' AS cause, c1 AS total_minutes, t.* FROM t
  UNION ALL SELECT 'WeatherDelay', c2, t.* FROM t
  UNION ALL SELECT 'NASDelay', c3, t.* FROM t
  UNION ALL SELECT 'SecurityDelay', c4, t.* FROM t
  UNION ALL SELECT 'LateAircraftDelay', c5, t.* FROM t
)
SELECT cause, CAST(total_minutes AS BIGINT) AS total_minutes,
       CAST(total_minutes AS DOUBLE)
         / NULLIF(coalesce(c1, 0) + coalesce(c2, 0) + coalesce(c3, 0) + coalesce(c4, 0)
                  + coalesce(c5, 0), 0) AS share
FROM causes
