-- Value and number of lines of every order with lines.
WITH r AS (SELECT Item.* FROM order_snapshot),
o AS (
  SELECT orderId AS order_id, customerId AS customer_id,
         CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z')
              THEN CAST(TRY_CAST(substr(date, 1, 23) AS TIMESTAMP) AS DATE) END AS order_date
  FROM r WHERE ENTITY_TYPE = 'ORDER'
),
l AS (SELECT orderId AS order_id, price, quantity FROM r WHERE ENTITY_TYPE = 'ORDER_ITEM')
SELECT o.order_id, o.customer_id, o.order_date,
       CAST(SUM(l.price * l.quantity) AS DECIMAL(31,2)) AS total, COUNT(*) AS lines
FROM o JOIN l ON o.order_id = l.order_id
GROUP BY o.order_id, o.customer_id, o.order_date
