-- Exports, data files and bytes written per table and day.
WITH o AS (
  SELECT regexp_extract(key, '^(Item|CustomerOrder)/AWSDynamoDB/', 1) AS table_name, CAST(last_modified AS DATE) AS day,
         regexp_matches(key, '^(Item|CustomerOrder)/AWSDynamoDB/[^/]+/manifest-files\.json$') AS is_marker,
         ends_with(key, '.ion.gz') AS is_data, size
  FROM export_objects
)
SELECT table_name, day, COUNT(*) FILTER (WHERE is_marker) AS exports, COUNT(*) FILTER (WHERE is_data) AS data_files,
       CAST(COALESCE(SUM(size) FILTER (WHERE is_data), 0) AS BIGINT) AS data_bytes
FROM o WHERE table_name <> '' GROUP BY 1, 2
