-- Earnings of every order date in the snapshot.
WITH r AS (SELECT Item.* FROM order_snapshot),
o AS (
  SELECT orderId AS order_id,
         CAST(TRY_CAST(substr(date, 1, 23) AS TIMESTAMP) AS DATE) AS order_date
  FROM r
  WHERE ENTITY_TYPE = 'ORDER' AND regexp_full_match(date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z')
),
l AS (SELECT orderId AS order_id, price, quantity FROM r WHERE ENTITY_TYPE = 'ORDER_ITEM')
SELECT o.order_date, CAST(SUM(l.price * l.quantity) AS DECIMAL(31,2)) AS total
FROM o JOIN l ON o.order_id = l.order_id
WHERE o.order_date IS NOT NULL
GROUP BY o.order_date ORDER BY o.order_date
