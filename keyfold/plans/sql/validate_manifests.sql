-- Missing listed files, unlisted data files and wrong line counts.
WITH m AS (
  SELECT bucket, key, regexp_extract(key, '^([^/]+)/AWSDynamoDB/([^/]+)/', 2) AS export_id
  FROM export_objects
  WHERE ends_with(key, 'manifest-files.json') AND regexp_matches(key, '^([^/]+)/AWSDynamoDB/([^/]+)/')
    AND regexp_extract(key, '^([^/]+)/AWSDynamoDB/([^/]+)/', 1) IN ('Item', 'CustomerOrder')
),
e AS (
  SELECT m.bucket, m.export_id, json_extract_string(l.line, '$.dataFileS3Key') AS data_key,
         TRY_CAST(json_extract_string(l.line, '$.itemCount') AS BIGINT) AS item_count
  FROM m JOIN export_lines l ON l.bucket = m.bucket AND l.key = m.key
),
e2 AS (SELECT * FROM e WHERE data_key IS NOT NULL),
f AS (
  SELECT bucket, key AS data_key,
         CASE WHEN regexp_matches(key, '^(Item|CustomerOrder)/AWSDynamoDB/([^/]+)/data/[^/]+$')
              THEN regexp_extract(key, '^(Item|CustomerOrder)/AWSDynamoDB/([^/]+)/data/[^/]+$', 2) END AS export_id
  FROM export_objects
  WHERE ends_with(key, '.ion.gz') AND (regexp_matches(key, '^(Item|CustomerOrder)/AWSDynamoDB/([^/]+)/data/[^/]+$')
     OR regexp_matches(key, '^(Item|CustomerOrder)/AWSDynamoDB/data/[^/]+$'))
),
lc AS (SELECT bucket, key AS data_key, COUNT(*) AS line_count FROM export_lines GROUP BY 1, 2)
SELECT DISTINCT * FROM (
  SELECT e2.bucket, e2.data_key, 'missing' AS problem, e2.export_id, e2.item_count AS listed_count, NULL::BIGINT AS line_count
  FROM e2 WHERE NOT EXISTS (SELECT 1 FROM export_objects o WHERE o.bucket = e2.bucket AND o.key = e2.data_key)
  UNION ALL
  SELECT f.bucket, f.data_key, 'unlisted', f.export_id, NULL::BIGINT, COALESCE(lc.line_count, 0)
  FROM f LEFT JOIN lc ON lc.bucket = f.bucket AND lc.data_key = f.data_key
  WHERE NOT EXISTS (SELECT 1 FROM e2 WHERE e2.bucket = f.bucket AND e2.data_key = f.data_key)
  UNION ALL
  SELECT e2.bucket, e2.data_key, 'count_mismatch', e2.export_id, e2.item_count, COALESCE(lc.line_count, 0)
  FROM e2 LEFT JOIN lc ON lc.bucket = e2.bucket AND lc.data_key = e2.data_key
  WHERE EXISTS (SELECT 1 FROM export_objects o WHERE o.bucket = e2.bucket AND o.key = e2.data_key)
    AND e2.item_count IS DISTINCT FROM COALESCE(lc.line_count, 0)
)
