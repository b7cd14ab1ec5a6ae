-- Items carrying more than one percent of all units sold (exact units).
WITH l AS (SELECT Item.itemId AS item_id, Item.quantity AS quantity FROM order_snapshot WHERE Item.ENTITY_TYPE = 'ORDER_ITEM'),
u AS (SELECT item_id, SUM(quantity) AS units FROM l GROUP BY item_id)
SELECT item_id, CAST(units AS BIGINT) AS units FROM u
WHERE units > 0.01 * (SELECT SUM(quantity) FROM l)
