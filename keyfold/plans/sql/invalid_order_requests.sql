-- Submitted orders that are rejected or carry suspicious content.
WITH r AS (SELECT DISTINCT ON (request_id) * FROM order_requests),
p AS (
  SELECT request_id, list_sort(list_filter([
      CASE WHEN placed_order.items IS NOT NULL
            AND NOT (len(list_filter(list_transform(placed_order.items, lambda i: i.itemId), lambda x: x IS NOT NULL)) = len(list_distinct(list_transform(placed_order.items, lambda i: i.itemId)))
                     AND len(list_filter(placed_order.items, lambda i: i.itemId IS NULL)) <= 1)
           THEN 'duplicate_item' END,
      CASE WHEN placed_order.items IS NULL OR len(placed_order.items) = 0 THEN 'no_items' END,
      CASE WHEN len(list_filter(placed_order.items, lambda i: i.quantity IS NULL OR i.quantity <= 0)) > 0 THEN 'zero_quantity' END,
      CASE WHEN placed_order.customerId IS NULL OR customer.customerId IS NULL
             OR placed_order.customerId <> customer.customerId THEN 'customer_mismatch' END
    ], lambda x: x IS NOT NULL)) AS problems
  FROM r
)
SELECT request_id, problems, list_contains(problems, 'duplicate_item') AS rejected FROM p WHERE len(problems) > 0
