-- Price times quantity of every order line.
WITH r AS (SELECT UNNEST(Item) FROM order_snapshot), l AS (SELECT orderId AS order_id, itemId AS item_id, itemName AS item_name, price, quantity FROM r WHERE ENTITY_TYPE = 'ORDER_ITEM') SELECT order_id, item_id, price * quantity AS amount FROM l
