-- Per-distance averages numbered by ascending distance, the NULL distance last.
SELECT CAST(row_number() OVER (ORDER BY Distance ASC NULLS LAST) AS INTEGER) AS position, *
FROM {{delay_by_distance}} AS d
