-- Per day, change-based earnings against earnings on the rebuilt current state.
WITH n AS (SELECT UNNEST(NewImage) FROM order_log WHERE NewImage IS NOT NULL),
no AS (SELECT DISTINCT orderId AS order_id, customerId AS customer_id, CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z') THEN CAST(TRY_CAST(substr(date, 1, 23) AS TIMESTAMP) AS DATE) END AS order_date
       FROM n WHERE ENTITY_TYPE = 'ORDER'),
nl AS (SELECT DISTINCT orderId AS order_id, itemId, itemName, price, quantity
       FROM n WHERE ENTITY_TYPE = 'ORDER_ITEM'),
cb AS (SELECT no.order_date, CAST(SUM(nl.price * nl.quantity) AS DECIMAL(31,2)) AS total
       FROM no JOIN nl ON no.order_id = nl.order_id WHERE no.order_date IS NOT NULL GROUP BY 1),
r AS (SELECT NewImage AS image, row_number() OVER (PARTITION BY PK, SK ORDER BY write_ts DESC, seq DESC) AS rn
      FROM order_log),
s AS (SELECT UNNEST(image) FROM r WHERE rn = 1 AND image IS NOT NULL),
so AS (SELECT orderId AS order_id, CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z') THEN CAST(TRY_CAST(substr(date, 1, 23) AS TIMESTAMP) AS DATE) END AS order_date FROM s WHERE ENTITY_TYPE = 'ORDER'),
sl AS (SELECT orderId AS order_id, price, quantity FROM s WHERE ENTITY_TYPE = 'ORDER_ITEM'),
cu AS (SELECT so.order_date, CAST(SUM(sl.price * sl.quantity) AS DECIMAL(31,2)) AS total
       FROM so JOIN sl ON so.order_id = sl.order_id WHERE so.order_date IS NOT NULL GROUP BY 1)
SELECT COALESCE(cb.order_date, cu.order_date) AS order_date, cb.total AS change_based, cu.total AS current,
       CAST(cb.total - cu.total AS DECIMAL(32,2)) AS difference
FROM cb FULL OUTER JOIN cu ON cb.order_date = cu.order_date
