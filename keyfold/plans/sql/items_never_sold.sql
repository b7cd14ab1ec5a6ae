-- Catalog entries that no order line refers to.
SELECT Item.itemId AS itemId, Item.category AS category, Item.name AS name, Item.price AS price
FROM item_snapshot s
WHERE Item.itemId IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM order_snapshot o WHERE o.Item.ENTITY_TYPE = 'ORDER_ITEM' AND o.Item.itemId = s.Item.itemId)
