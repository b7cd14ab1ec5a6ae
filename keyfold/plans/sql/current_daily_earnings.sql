-- Earnings of every day on the state rebuilt from the whole log.
WITH r AS (
  SELECT NewImage AS image, row_number() OVER (PARTITION BY PK, SK ORDER BY write_ts DESC, seq DESC) AS rn
  FROM order_log
),
s AS (SELECT UNNEST(image) FROM r WHERE rn = 1 AND image IS NOT NULL),
o AS (SELECT orderId AS order_id, CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z') THEN CAST(TRY_CAST(substr(date, 1, 23) AS TIMESTAMP) AS DATE) END AS order_date FROM s WHERE ENTITY_TYPE = 'ORDER'),
l AS (SELECT orderId AS order_id, price, quantity FROM s WHERE ENTITY_TYPE = 'ORDER_ITEM')
SELECT o.order_date, CAST(SUM(l.price * l.quantity) AS DECIMAL(31,2)) AS total
FROM o JOIN l ON o.order_id = l.order_id
WHERE o.order_date IS NOT NULL
GROUP BY o.order_date
