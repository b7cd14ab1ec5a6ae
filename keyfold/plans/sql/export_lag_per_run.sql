-- Export runs with the markers of the exports they started.
SELECT r.table_name, r.export_type, r.run_ts, r.run_ts::DATE AS day, s.bucket, s.export_id,
    o.last_modified AS marker_ts, date_diff('microsecond', r.run_ts, o.last_modified) / 1000000.0::DOUBLE AS lag_seconds
FROM (SELECT DISTINCT table_name, export_type, run_ts FROM export_runs) r
LEFT JOIN export_starts s USING (table_name, export_type, run_ts)
LEFT JOIN export_objects o ON o.bucket = s.bucket AND o.key = s.table_name || '/AWSDynamoDB/' || s.export_id || '/manifest-files.json'
