-- Item snapshot entries per stored category.
SELECT Item.category AS category, COUNT(*) AS total_items
FROM item_snapshot WHERE Item.itemId IS NOT NULL GROUP BY Item.category
