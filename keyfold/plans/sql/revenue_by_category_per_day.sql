-- Revenue and units per order day and catalog category.
WITH r AS (SELECT UNNEST(Item) FROM order_snapshot),
o AS (SELECT orderId AS order_id, CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z') THEN CAST(TRY_CAST(substr(date, 1, 23) AS TIMESTAMP) AS DATE) END AS order_date FROM r WHERE ENTITY_TYPE = 'ORDER'),
l AS (SELECT orderId AS order_id, itemId, price, quantity FROM r WHERE ENTITY_TYPE = 'ORDER_ITEM'),
i AS (SELECT Item.itemId AS itemId, Item.category AS category FROM item_snapshot WHERE Item.itemId IS NOT NULL)
SELECT o.order_date, i.category, CAST(SUM(l.price * l.quantity) AS DECIMAL(31,2)) AS revenue,
       CAST(SUM(l.quantity) AS DECIMAL(20,0)) AS units
FROM o JOIN l ON o.order_id = l.order_id LEFT JOIN i ON i.itemId = l.itemId
WHERE o.order_date IS NOT NULL
GROUP BY 1, 2
