-- The Item snapshot with each item's last PUT put.
WITH i AS (SELECT UNNEST(Item) FROM item_snapshot WHERE Item.itemId IS NOT NULL), w AS (SELECT item_id AS itemId, category, name, price, row_number() OVER (PARTITION BY item_id ORDER BY write_ts DESC, seq DESC) AS rn FROM item_writes WHERE op = 'PUT'), u AS (SELECT itemId, category, name, price FROM w WHERE rn = 1)
SELECT * FROM i WHERE itemId NOT IN (SELECT itemId FROM u) UNION ALL SELECT * FROM u
