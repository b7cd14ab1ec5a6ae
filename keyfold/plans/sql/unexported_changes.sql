-- Changes per day in no valid CustomerOrder export window.
WITH w AS (
  SELECT * FROM (
    SELECT table_name,
           CASE WHEN earliest_restorable IS NULL OR earliest_restorable < CAST(CAST(run_ts AS DATE) AS TIMESTAMP)
                THEN CAST(CAST(run_ts AS DATE) AS TIMESTAMP) ELSE earliest_restorable END AS window_start,
           run_ts AS window_end
    FROM export_runs WHERE export_type = 'INCREMENTAL_EXPORT'
  ) WHERE table_name = 'CustomerOrder' AND window_start < window_end AND window_end - window_start <= INTERVAL 24 HOUR
),
c AS (SELECT DISTINCT ON (seq) seq, write_ts FROM order_log)
SELECT CAST(write_ts AS DATE) AS day, COUNT(*) AS changes
FROM c WHERE NOT EXISTS (SELECT 1 FROM w WHERE c.write_ts >= w.window_start AND c.write_ts < w.window_end)
GROUP BY 1
