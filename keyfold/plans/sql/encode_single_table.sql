-- Every row the submitted orders put, in the single-table design.
SELECT 'CUSTOMER#' || customer.customerId AS PK, 'CUSTOMER#' || customer.customerId AS SK, customer.customerId AS customerId, customer.date AS date, 'CUSTOMER' AS ENTITY_TYPE, NULL::VARCHAR AS orderId, customer.email AS email, customer.name AS name, NULL::VARCHAR AS itemId, NULL::VARCHAR AS itemName, NULL::DECIMAL(10,2) AS price, NULL::DECIMAL(10,0) AS quantity FROM order_requests
UNION ALL SELECT 'CUSTOMER#' || customer.customerId, 'ORDER#' || placed_order.orderId, customer.customerId, placed_order.date, 'ORDER', placed_order.orderId, NULL, NULL, NULL, NULL, NULL, NULL FROM order_requests
UNION ALL SELECT 'ORDER#' || it.orderId, 'ORDER_ITEM#' || it.itemId, NULL, it.date, 'ORDER_ITEM', it.orderId, NULL, NULL, it.itemId, it.itemName, it.price, CAST(it.quantity AS DECIMAL(10,0)) FROM (SELECT UNNEST(placed_order.items) AS it FROM order_requests)
