-- Completed exports from their marker objects.
SELECT bucket, key, regexp_extract(key, '^([^/]+)/AWSDynamoDB/([^/]+)/', 1) AS table_name,
       regexp_extract(key, '^([^/]+)/AWSDynamoDB/([^/]+)/', 2) AS export_id,
       regexp_extract(key, '^([^/]+)/AWSDynamoDB/([^/]+)/', 1) IN ('Item', 'CustomerOrder') AS known,
       last_modified
FROM export_objects
WHERE ends_with(key, 'manifest-files.json') AND regexp_matches(key, '^([^/]+)/AWSDynamoDB/([^/]+)/')
