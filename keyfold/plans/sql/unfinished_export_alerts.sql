-- Started exports without a marker before the midnight that ends the day of their run.
WITH clock AS (
    SELECT greatest((SELECT max(run_ts) FROM export_starts), (SELECT max(last_modified) FROM export_objects)) AS now
)
SELECT DISTINCT s.bucket, s.export_id, s.table_name, s.export_type, s.run_ts, s.run_ts::DATE::TIMESTAMP + INTERVAL 1 DAY AS deadline
FROM export_starts s, clock
WHERE s.run_ts::DATE::TIMESTAMP + INTERVAL 1 DAY <= now
  AND NOT EXISTS (
    SELECT 1 FROM export_objects o
    WHERE o.bucket = s.bucket AND o.key = s.table_name || '/AWSDynamoDB/' || s.export_id || '/manifest-files.json'
      AND o.last_modified < s.run_ts::DATE::TIMESTAMP + INTERVAL 1 DAY
  )
