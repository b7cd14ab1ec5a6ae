-- Orders, spend and first and last order day per customer of the snapshot.
WITH r AS (SELECT UNNEST(Item) FROM order_snapshot),
o AS (SELECT orderId AS order_id, customerId AS customer_id, CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z') THEN CAST(TRY_CAST(substr(date, 1, 23) AS TIMESTAMP) AS DATE) END AS order_date FROM r WHERE ENTITY_TYPE = 'ORDER'),
l AS (SELECT orderId AS order_id, price, quantity FROM r WHERE ENTITY_TYPE = 'ORDER_ITEM'),
t AS (SELECT o.order_id, o.customer_id, o.order_date, SUM(l.price * l.quantity) AS total
      FROM o JOIN l ON o.order_id = l.order_id GROUP BY 1, 2, 3),
c AS (SELECT customerId AS customer_id, MIN(name) AS customer_name FROM r
      WHERE ENTITY_TYPE = 'CUSTOMER' AND customerId IS NOT NULL GROUP BY 1)
SELECT t.customer_id, c.customer_name, COUNT(DISTINCT t.order_id) AS orders,
       CAST(SUM(t.total) AS DECIMAL(38,2)) AS spend, MIN(t.order_date) AS first_order, MAX(t.order_date) AS last_order
FROM t LEFT JOIN c ON t.customer_id = c.customer_id
GROUP BY t.customer_id, c.customer_name
