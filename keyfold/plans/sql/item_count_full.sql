-- Entries of the Item snapshot with an id.
SELECT COUNT(Item.itemId) AS total_items FROM item_snapshot
