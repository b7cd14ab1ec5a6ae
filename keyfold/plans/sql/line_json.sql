-- Every order line record as JSON, NULL fields kept.
WITH r AS (SELECT UNNEST(Item) FROM order_snapshot), l AS (SELECT orderId AS order_id, itemId AS item_id, itemName AS item_name, price, quantity FROM r WHERE ENTITY_TYPE = 'ORDER_ITEM') SELECT order_id, to_json({'item_id': item_id, 'item_name': item_name, 'quantity': TRY_CAST(quantity AS INTEGER), 'price': CAST(price AS DOUBLE)})::VARCHAR AS json FROM l
