-- Newest completed full export with data files per bucket and table.
WITH m AS (
  SELECT bucket, regexp_extract(key, '^([^/]+)/AWSDynamoDB/([^/]+)/', 1) AS table_name,
         regexp_extract(key, '^([^/]+)/AWSDynamoDB/([^/]+)/', 2) AS export_id, last_modified
  FROM export_objects
  WHERE ends_with(key, 'manifest-files.json') AND regexp_matches(key, '^([^/]+)/AWSDynamoDB/([^/]+)/')
),
c AS (
  SELECT * FROM m WHERE table_name IN ('Item', 'CustomerOrder') AND EXISTS (
    SELECT 1 FROM export_objects o WHERE o.bucket = m.bucket
      AND starts_with(o.key, m.table_name || '/AWSDynamoDB/' || m.export_id || '/data/'))
)
SELECT bucket, table_name, export_id, last_modified FROM (
  SELECT *, row_number() OVER (PARTITION BY bucket, table_name ORDER BY last_modified DESC, export_id DESC) AS rn FROM c
) WHERE rn = 1
