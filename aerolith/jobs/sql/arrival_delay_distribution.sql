-- Histogram of converted arrival delay in 15-minute bins over distinct staged lines.
WITH m AS (
  SELECT TRY_CAST(NULLIF(regexp_extract(ArrDelay, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1), '')
                  AS INTEGER) AS minutes
  FROM {{dedup_full_row}} AS d
)
SELECT CAST(floor(minutes / 15) * 15 AS INTEGER) AS bin_start, count(*) AS flights
FROM m
WHERE minutes IS NOT NULL
GROUP BY 1
