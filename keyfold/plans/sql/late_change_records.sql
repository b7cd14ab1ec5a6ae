-- Records stored after a change of the same key at least one hour newer (storage order = row order).
WITH l AS (SELECT *, row_number() OVER () AS pos FROM order_log),
s AS (
  SELECT *, max(write_ts) OVER (PARTITION BY PK, SK ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_stored_before
  FROM l
),
late AS (SELECT * FROM s WHERE newest_stored_before >= write_ts + INTERVAL 1 HOUR)
SELECT seq, PK, SK, write_ts, newest_stored_before,
       (epoch_us(newest_stored_before) - epoch_us(write_ts)) / 3600000000.0 AS hours_late
FROM (SELECT *, row_number() OVER (PARTITION BY seq ORDER BY pos) AS rn FROM late) WHERE rn = 1
