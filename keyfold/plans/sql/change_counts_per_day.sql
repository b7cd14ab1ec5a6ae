-- Inserts, updates and deletes per UTC day and entity kind, each seq once.
SELECT CAST(write_ts AS DATE) AS day,
       COALESCE(NewImage.ENTITY_TYPE, OldImage.ENTITY_TYPE) AS entity_type,
       CASE WHEN OldImage IS NULL THEN 'insert' WHEN NewImage IS NULL THEN 'delete' ELSE 'update' END AS kind,
       COUNT(DISTINCT seq) AS changes
FROM order_log GROUP BY 1, 2, 3
