-- Orders that have no line.
WITH r AS (SELECT UNNEST(Item) FROM order_snapshot)
SELECT PK, SK, orderId, customerId, date FROM r o
WHERE ENTITY_TYPE = 'ORDER'
  AND NOT EXISTS (SELECT 1 FROM r l WHERE l.ENTITY_TYPE = 'ORDER_ITEM' AND l.orderId = o.orderId)
