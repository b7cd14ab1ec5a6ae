-- Live keys per day and entity kind at the end of every day, rebuilt day by day.
WITH days AS (
  SELECT UNNEST(generate_series(CAST(MIN(write_ts) AS DATE), CAST(MAX(write_ts) AS DATE), INTERVAL 1 DAY))::DATE AS day
  FROM order_log
),
v AS (
  SELECT d.day, l.PK, l.SK, l.NewImage,
         row_number() OVER (PARTITION BY d.day, l.PK, l.SK ORDER BY l.write_ts DESC, l.seq DESC) AS rn
  FROM days d JOIN order_log l ON l.write_ts < d.day + INTERVAL 1 DAY
)
SELECT day, NewImage.ENTITY_TYPE AS entity_type, COUNT(*) AS live
FROM v WHERE rn = 1 AND NewImage IS NOT NULL GROUP BY 1, 2
