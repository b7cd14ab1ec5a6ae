-- Orders whose customer row is missing.
WITH r AS (SELECT UNNEST(Item) FROM order_snapshot)
SELECT PK, SK, orderId, customerId FROM r o
WHERE ENTITY_TYPE = 'ORDER'
  AND NOT EXISTS (SELECT 1 FROM r c WHERE c.ENTITY_TYPE = 'CUSTOMER' AND c.customerId = o.customerId)
