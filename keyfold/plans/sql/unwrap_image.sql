-- New images of all change records as flat rows.
SELECT NewImage.PK AS PK, NewImage.SK AS SK, NewImage.customerId AS customerId, NewImage.date AS date, NewImage.ENTITY_TYPE AS ENTITY_TYPE, NewImage.orderId AS orderId, NewImage.email AS email, NewImage.name AS name, NewImage.itemId AS itemId, NewImage.itemName AS itemName, NewImage.price AS price, NewImage.quantity AS quantity FROM order_log
