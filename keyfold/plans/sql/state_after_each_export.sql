-- Table size by kind after replaying the netted incremental exports in run order.
WITH w AS (
  SELECT * FROM (
    SELECT table_name, run_ts,
           CASE WHEN earliest_restorable IS NULL OR earliest_restorable < CAST(CAST(run_ts AS DATE) AS TIMESTAMP)
                THEN CAST(CAST(run_ts AS DATE) AS TIMESTAMP) ELSE earliest_restorable END AS window_start
    FROM export_runs WHERE export_type = 'INCREMENTAL_EXPORT'
  ) WHERE table_name = 'CustomerOrder' AND window_start < run_ts AND run_ts - window_start <= INTERVAL 24 HOUR
),
p AS (
  SELECT w.run_ts, l.PK, l.SK,
         arg_min_null(l.OldImage, (l.write_ts, l.seq)) AS OldImage, arg_max_null(l.NewImage, (l.write_ts, l.seq)) AS NewImage
  FROM w JOIN order_log l ON l.write_ts >= w.window_start AND l.write_ts < w.run_ts
  GROUP BY 1, 2, 3
),
n AS (SELECT * FROM p WHERE OldImage IS NOT NULL OR NewImage IS NOT NULL),
s AS (
  SELECT r.run_ts, n.PK, n.SK, arg_max_null(n.NewImage, n.run_ts) AS image
  FROM (SELECT DISTINCT run_ts FROM w) r JOIN n ON n.run_ts <= r.run_ts
  GROUP BY 1, 2, 3
)
SELECT r.run_ts,
       COUNT(*) FILTER (WHERE s.image.ENTITY_TYPE = 'CUSTOMER') AS customers,
       COUNT(*) FILTER (WHERE s.image.ENTITY_TYPE = 'ORDER') AS orders,
       COUNT(*) FILTER (WHERE s.image.ENTITY_TYPE = 'ORDER_ITEM') AS lines
FROM (SELECT DISTINCT run_ts FROM w) r LEFT JOIN s ON s.run_ts = r.run_ts AND s.image IS NOT NULL
GROUP BY r.run_ts
