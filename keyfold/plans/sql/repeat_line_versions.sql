-- Order lines with several distinct recorded versions.
WITH v AS (
  SELECT DISTINCT NewImage.orderId AS orderId, NewImage.itemId AS itemId, NewImage.itemName AS itemName,
         NewImage.price AS price, NewImage.quantity AS quantity
  FROM order_log WHERE NewImage IS NOT NULL AND NewImage.ENTITY_TYPE = 'ORDER_ITEM'
)
SELECT orderId, itemId, COUNT(*) AS versions,
       list_sort(list_distinct(list(CAST(quantity AS BIGINT)))) AS quantities
FROM v GROUP BY orderId, itemId HAVING COUNT(*) >= 2
