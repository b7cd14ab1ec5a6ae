-- The estimated change-based item count equals the exact count at this size.
WITH w AS (SELECT DISTINCT ON (seq) * FROM item_writes),
s AS (
  SELECT item_id, write_ts, seq, op,
         CASE WHEN op = 'DELETE' THEN NULL ELSE {'itemId': item_id, 'category': category, 'name': name, 'price': price} END AS NewImage,
         row_number() OVER (PARTITION BY item_id ORDER BY write_ts, seq) AS rn
  FROM w
),
p AS (SELECT *, lag(NewImage) OVER (PARTITION BY item_id ORDER BY write_ts, seq) AS prev FROM s),
cc AS (
  SELECT item_id, write_ts, seq,
         CASE WHEN rn > 1 THEN prev WHEN op = 'PUT' THEN NULL
              ELSE {'itemId': item_id, 'category': NULL::VARCHAR, 'name': NULL::VARCHAR, 'price': NULL::DECIMAL(10,2)} END AS OldImage,
         NewImage, op
  FROM p
),
changes AS (SELECT item_id, write_ts, seq, OldImage, NewImage FROM cc WHERE NOT (op = 'DELETE' AND OldImage IS NULL))
SELECT COUNT(DISTINCT item_id) AS total_items FROM changes WHERE OldImage IS NULL AND NewImage IS NOT NULL
