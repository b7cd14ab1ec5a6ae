-- The Item snapshot with each item's last UPDATE applied, missing items created.
WITH i AS (SELECT UNNEST(Item) FROM item_snapshot WHERE Item.itemId IS NOT NULL), w AS (SELECT item_id AS itemId, category, name, price, row_number() OVER (PARTITION BY item_id ORDER BY write_ts DESC, seq DESC) AS rn FROM item_writes WHERE op = 'UPDATE'), u AS (SELECT itemId, category, name, price FROM w WHERE rn = 1)
SELECT COALESCE(i.itemId, u.itemId) AS itemId, CASE WHEN u.itemId IS NOT NULL THEN u.category ELSE i.category END AS category, CASE WHEN u.itemId IS NOT NULL THEN u.name ELSE i.name END AS name, CASE WHEN u.itemId IS NOT NULL THEN u.price ELSE i.price END AS price FROM i FULL OUTER JOIN u ON i.itemId = u.itemId
