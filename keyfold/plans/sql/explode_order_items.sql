-- One row per line of every submitted order.
SELECT UNNEST(it, recursive := true) FROM (SELECT UNNEST(placed_order.items) AS it FROM order_requests)
