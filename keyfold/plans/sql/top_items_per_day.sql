-- The ten best-selling items of each day by units.
WITH r AS (SELECT UNNEST(Item) FROM order_snapshot),
o AS (SELECT orderId AS order_id, CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z') THEN CAST(TRY_CAST(substr(date, 1, 23) AS TIMESTAMP) AS DATE) END AS order_date FROM r WHERE ENTITY_TYPE = 'ORDER'),
l AS (SELECT orderId AS order_id, itemId AS item_id, price, quantity FROM r WHERE ENTITY_TYPE = 'ORDER_ITEM'),
a AS (SELECT o.order_date, l.item_id, CAST(SUM(l.quantity) AS DECIMAL(20,0)) AS units,
             CAST(SUM(l.price * l.quantity) AS DECIMAL(31,2)) AS revenue
      FROM o JOIN l ON o.order_id = l.order_id WHERE o.order_date IS NOT NULL GROUP BY 1, 2),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY order_date ORDER BY units DESC NULLS LAST, item_id NULLS FIRST) AS INTEGER) AS item_rank FROM a)
SELECT order_date, item_rank, item_id, units, revenue FROM k WHERE item_rank <= 10
