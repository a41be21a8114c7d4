-- Every header field: 1-based position, the field without quotes, and the trimmed name.
WITH h AS (
  SELECT file_path,
         list_transform(string_split(regexp_replace(header, '[\r\n]+$', ''), ','),
                        lambda f: regexp_replace(f, '^"|"$', '', 'g')) AS fields
  FROM landing_files
  WHERE header IS NOT NULL
), e AS (
  SELECT file_path, unnest(generate_series(1, len(fields))) AS position, unnest(fields) AS raw_name
  FROM h
)
SELECT file_path, CAST(position AS INTEGER) AS position, raw_name,
       regexp_replace(raw_name, '^\s+|\s+$', '', 'g') AS name
FROM e
