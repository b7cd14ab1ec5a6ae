-- Netted changes in the gaps between valid incremental windows, gaps cut at midnight.
WITH windows AS (
    SELECT greatest(run_ts::DATE::TIMESTAMP, earliest_restorable) AS s, run_ts AS e
    FROM export_runs WHERE export_type = 'INCREMENTAL_EXPORT' AND table_name = 'CustomerOrder'
),
valid AS (SELECT * FROM windows WHERE s < e AND e - s <= INTERVAL 24 HOUR),
outside AS (
    SELECT DISTINCT * FROM order_log
    WHERE write_ts >= (SELECT min(s) FROM valid) AND write_ts < (SELECT max(e) FROM valid)
      AND NOT EXISTS (SELECT 1 FROM valid WHERE write_ts >= s AND write_ts < e)
),
placed AS (
    SELECT *,
        greatest((SELECT max(e) FROM valid WHERE e <= write_ts), write_ts::DATE::TIMESTAMP) AS gap_start,
        least((SELECT min(s) FROM valid WHERE s > write_ts), write_ts::DATE::TIMESTAMP + INTERVAL 1 DAY) AS gap_end
    FROM outside
),
netted AS (
    SELECT gap_start, gap_end, PK, SK,
        arg_min({'i': OldImage}, (write_ts, seq)).i AS OldImage, arg_max({'i': NewImage}, (write_ts, seq)).i AS NewImage
    FROM placed GROUP BY ALL
)
SELECT * FROM netted WHERE OldImage IS NOT NULL OR NewImage IS NOT NULL
