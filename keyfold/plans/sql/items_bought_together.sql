-- Pairs of items by the number of orders that contain both.
WITH contents AS (
    SELECT DISTINCT Item.orderId AS o, Item.itemId AS i
    FROM order_snapshot
    WHERE Item.ENTITY_TYPE = 'ORDER_ITEM' AND Item.itemId IS NOT NULL
      AND Item.orderId IN (SELECT Item.orderId FROM order_snapshot WHERE Item.ENTITY_TYPE = 'ORDER' AND Item.orderId IS NOT NULL)
),
each AS (SELECT i, count(*) AS n FROM contents GROUP BY i),
pairs AS (
    SELECT a.i AS item_a, b.i AS item_b, count(*) AS orders
    FROM contents a JOIN contents b ON a.o = b.o AND a.i < b.i
    GROUP BY ALL
)
SELECT item_a, item_b, orders, a.n AS orders_a, b.n AS orders_b
FROM pairs JOIN each a ON a.i = item_a JOIN each b ON b.i = item_b
