-- Distinct line versions among all new images.
SELECT DISTINCT NewImage.orderId AS order_id, NewImage.itemId AS item_id, NewImage.itemName AS item_name, NewImage.price AS price, NewImage.quantity AS quantity FROM order_log WHERE NewImage IS NOT NULL AND NewImage.ENTITY_TYPE = 'ORDER_ITEM'
