-- Change-based earnings of 2025-11-20: distinct new images of all change records.
WITH n AS (SELECT UNNEST(NewImage) FROM order_log WHERE NewImage IS NOT NULL),
o AS (SELECT DISTINCT orderId AS order_id, customerId AS customer_id, CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z') THEN CAST(TRY_CAST(substr(date, 1, 23) AS TIMESTAMP) AS DATE) END AS order_date
      FROM n WHERE ENTITY_TYPE = 'ORDER'),
l AS (SELECT DISTINCT orderId AS order_id, itemId, itemName, price, quantity
      FROM n WHERE ENTITY_TYPE = 'ORDER_ITEM')
SELECT o.order_date, CAST(SUM(l.price * l.quantity) AS DECIMAL(31,2)) AS total
FROM o JOIN l ON o.order_id = l.order_id
WHERE o.order_date = DATE '2025-11-20'
GROUP BY o.order_date
