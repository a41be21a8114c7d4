-- Per file: the month holding most dated lines (ties: later), lines, and lines dated before it.
WITH dated AS (
  SELECT src_file,
         CASE WHEN regexp_full_match(FlightDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(FlightDate, '%Y-%m-%d') AS DATE)
              WHEN regexp_full_match(FlightDate, '[0-9]{8}')
                THEN CAST(try_strptime(FlightDate, '%Y%m%d') AS DATE) END AS d
  FROM ontime_raw
), m AS (
  SELECT src_file, date_trunc('month', d) AS m, count(*) AS n FROM dated WHERE d IS NOT NULL GROUP BY 1, 2
), fm AS (
  SELECT src_file, max_by(m, (n, m)) AS file_month FROM m GROUP BY 1
)
SELECT dated.src_file, CAST(fm.file_month AS DATE) AS file_month, count(*) AS lines,
       count(*) FILTER (WHERE d < fm.file_month) AS late_lines,
       min(d) FILTER (WHERE d < fm.file_month) AS earliest_date
FROM dated JOIN fm ON dated.src_file = fm.src_file
WHERE d IS NOT NULL
GROUP BY dated.src_file, fm.file_month
