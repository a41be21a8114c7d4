-- Stated year, month, day and weekday (1 = Monday) checked against the parsed flight date.
WITH c AS (
  SELECT CASE WHEN regexp_full_match(FlightDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(FlightDate, '%Y-%m-%d') AS DATE)
              WHEN regexp_full_match(FlightDate, '[0-9]{8}')
                THEN CAST(try_strptime(FlightDate, '%Y%m%d') AS DATE) END AS d,
         TRY_CAST(NULLIF(regexp_extract(COLUMNS(['Year', 'Month', 'DayofMonth', 'DayOfWeek']),
             '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1), '') AS INTEGER)
  FROM ontime_raw
)
SELECT 'Year' AS field, count(*) FILTER (WHERE d IS NOT NULL AND Year IS NOT NULL) AS checked,
       count(*) FILTER (WHERE d IS NOT NULL AND Year IS NOT NULL AND Year <> year(d)) AS mismatches FROM c
UNION ALL
SELECT 'Month', count(*) FILTER (WHERE d IS NOT NULL AND Month IS NOT NULL),
       count(*) FILTER (WHERE d IS NOT NULL AND Month IS NOT NULL AND Month <> month(d)) FROM c
UNION ALL
SELECT 'DayofMonth', count(*) FILTER (WHERE d IS NOT NULL AND DayofMonth IS NOT NULL),
       count(*) FILTER (WHERE d IS NOT NULL AND DayofMonth IS NOT NULL AND DayofMonth <> day(d)) FROM c
UNION ALL
SELECT 'DayOfWeek', count(*) FILTER (WHERE d IS NOT NULL AND DayOfWeek IS NOT NULL),
       count(*) FILTER (WHERE d IS NOT NULL AND DayOfWeek IS NOT NULL AND DayOfWeek <> isodow(d)) FROM c
