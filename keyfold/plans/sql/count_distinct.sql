-- Distinct item ids written to the catalog.
SELECT COUNT(DISTINCT item_id) AS total_items FROM item_writes
