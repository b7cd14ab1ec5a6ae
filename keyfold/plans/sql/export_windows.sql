-- Window of each incremental export run and whether it is valid.
WITH w AS (
  SELECT table_name, run_ts,
         CASE WHEN earliest_restorable IS NULL OR earliest_restorable < CAST(CAST(run_ts AS DATE) AS TIMESTAMP)
              THEN CAST(CAST(run_ts AS DATE) AS TIMESTAMP) ELSE earliest_restorable END AS window_start,
         run_ts AS window_end
  FROM export_runs WHERE export_type = 'INCREMENTAL_EXPORT'
)
SELECT *, window_start < window_end AND window_end - window_start <= INTERVAL 24 HOUR AS valid FROM w
