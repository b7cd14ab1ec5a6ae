-- The Item snapshot without items named by any DELETE.
WITH i AS (SELECT UNNEST(Item) FROM item_snapshot WHERE Item.itemId IS NOT NULL)
SELECT * FROM i WHERE itemId NOT IN (SELECT item_id FROM item_writes WHERE op = 'DELETE')
