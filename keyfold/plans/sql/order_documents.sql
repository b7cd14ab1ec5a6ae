-- Orders with their lines inside.
WITH lines AS (
    SELECT Item.orderId AS o,
           {'orderId': Item.orderId, 'itemId': Item.itemId, 'itemName': Item.itemName,
            'price': Item.price, 'quantity': Item.quantity, 'date': Item.date} AS line,
           row_number() OVER (PARTITION BY Item.orderId ORDER BY Item.itemId NULLS FIRST, Item.itemName NULLS FIRST,
               Item.price NULLS FIRST, Item.quantity NULLS FIRST, Item.date NULLS FIRST) AS place
    FROM order_snapshot WHERE Item.ENTITY_TYPE = 'ORDER_ITEM' AND Item.orderId IS NOT NULL
),
grouped AS (SELECT o, list(line ORDER BY place) AS items FROM lines GROUP BY o)
SELECT Item.PK, Item.SK, Item.orderId, Item.customerId, Item.date, coalesce(items, []) AS items
FROM order_snapshot LEFT JOIN grouped ON o = Item.orderId
WHERE Item.ENTITY_TYPE = 'ORDER'
