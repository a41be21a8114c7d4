-- Per staged file and raw column: lines, NULL values and blank (white space only) values.
WITH u AS (
  SELECT src_file, column_name, v
  FROM ontime_raw UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (src_file))))
)
SELECT src_file, column_name, count(*) AS lines, count(*) FILTER (WHERE v IS NULL) AS nulls,
       count(*) FILTER (WHERE v IS NOT NULL AND regexp_full_match(v, '\s*')) AS blanks
FROM u
GROUP BY src_file, column_name
