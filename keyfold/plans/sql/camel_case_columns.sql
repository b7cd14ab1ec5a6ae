-- Top order per day with camel-case column names.
WITH r AS (SELECT UNNEST(Item) FROM order_snapshot), o AS (SELECT orderId AS order_id, customerId AS customer_id, CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z') THEN CAST(TRY_CAST(substr(date, 1, 23) AS TIMESTAMP) AS DATE) END AS order_date FROM r WHERE ENTITY_TYPE = 'ORDER'), l AS (SELECT orderId AS order_id, itemId AS item_id, itemName AS item_name, price, quantity FROM r WHERE ENTITY_TYPE = 'ORDER_ITEM'), c AS (SELECT customerId AS customer_id, name, email FROM r WHERE ENTITY_TYPE = 'CUSTOMER'), g AS (SELECT o.order_date, o.order_id, o.customer_id, c.name AS customer_name, CAST(SUM(l.price * l.quantity) AS DECIMAL(31,2)) AS total, list({'item_id': l.item_id, 'item_name': l.item_name, 'quantity': TRY_CAST(l.quantity AS INTEGER), 'price': CAST(l.price AS DOUBLE)} ORDER BY l.item_id NULLS FIRST, l.item_name NULLS FIRST, TRY_CAST(l.quantity AS INTEGER) NULLS FIRST, CAST(l.price AS DOUBLE) NULLS FIRST) AS items FROM o JOIN l ON o.order_id = l.order_id JOIN c ON o.customer_id = c.customer_id WHERE o.order_date IS NOT NULL GROUP BY o.order_date, o.order_id, o.customer_id, c.name) SELECT order_date AS orderDate, order_id AS orderId, customer_id AS customerId, customer_name AS customerName, total, items FROM (SELECT *, row_number() OVER (PARTITION BY order_date ORDER BY total DESC NULLS LAST, order_id NULLS FIRST, customer_name NULLS FIRST) AS rn FROM g) WHERE rn = 1
