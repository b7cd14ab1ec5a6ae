-- CustomerOrder rows live after the whole log, as a full export carries them.
WITH r AS (
  SELECT NewImage AS image, row_number() OVER (PARTITION BY PK, SK ORDER BY write_ts DESC, seq DESC) AS rn
  FROM order_log
)
SELECT UNNEST(image) FROM r WHERE rn = 1 AND image IS NOT NULL
