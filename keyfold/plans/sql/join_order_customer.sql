-- Order lines paired with their customer.
WITH r AS (SELECT UNNEST(Item) FROM order_snapshot), o AS (SELECT orderId AS order_id, customerId AS customer_id, CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z') THEN CAST(TRY_CAST(substr(date, 1, 23) AS TIMESTAMP) AS DATE) END AS order_date FROM r WHERE ENTITY_TYPE = 'ORDER'), l AS (SELECT orderId AS order_id, itemId AS item_id, itemName AS item_name, price, quantity FROM r WHERE ENTITY_TYPE = 'ORDER_ITEM'), c AS (SELECT customerId AS customer_id, name, email FROM r WHERE ENTITY_TYPE = 'CUSTOMER') SELECT o.customer_id, o.order_id, o.order_date, l.item_id, l.item_name, l.price, l.quantity, c.name AS customer_name FROM o JOIN l ON o.order_id = l.order_id JOIN c ON o.customer_id = c.customer_id
