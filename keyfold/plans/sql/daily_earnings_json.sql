-- The all-days earnings report as JSON objects with camel-case keys and ISO dates.
WITH r AS (SELECT UNNEST(Item) FROM order_snapshot),
o AS (
  SELECT orderId AS order_id,
         CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z')
              THEN CAST(TRY_CAST(substr(date, 1, 23) AS TIMESTAMP) AS DATE) END AS order_date
  FROM r WHERE ENTITY_TYPE = 'ORDER'
),
l AS (SELECT orderId AS order_id, price, quantity FROM r WHERE ENTITY_TYPE = 'ORDER_ITEM'),
e AS (
  SELECT o.order_date, CAST(SUM(l.price * l.quantity) AS DECIMAL(31,2)) AS total
  FROM o JOIN l ON o.order_id = l.order_id WHERE o.order_date IS NOT NULL GROUP BY 1
)
SELECT order_date,
       '{"orderDate":"' || strftime(order_date, '%Y-%m-%dT00:00:00.000Z') || '"'
       || CASE WHEN total IS NULL THEN '' ELSE ',"total":' || CAST(total AS VARCHAR) END || '}' AS json
FROM e
