-- Order lines whose order row is missing.
WITH r AS (SELECT UNNEST(Item) FROM order_snapshot)
SELECT PK, SK, orderId, itemId FROM r l
WHERE ENTITY_TYPE = 'ORDER_ITEM'
  AND NOT EXISTS (SELECT 1 FROM r o WHERE o.ENTITY_TYPE = 'ORDER' AND o.orderId = l.orderId)
