-- CSV files directly in /staging/ (extension exactly csv), with base name up to the first dot.
WITH f AS (
  SELECT file_path, file_size, modified_at, regexp_extract(file_path, '[^/]*$') AS base
  FROM landing_files
  WHERE NOT is_dir AND regexp_full_match(file_path, '/staging/[^/]*')
)
SELECT file_path AS path, split_part(base, '.', 1) AS name,
       regexp_extract(base, '\.([^.]*)$', 1) AS extension, file_size AS size, modified_at AS modified
FROM f
WHERE base LIKE '%.%' AND regexp_extract(base, '\.([^.]*)$', 1) = 'csv'
