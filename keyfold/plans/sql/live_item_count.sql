-- Number of items present after all writes.
WITH l AS (
  SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY write_ts DESC, seq DESC) AS rn FROM item_writes
)
SELECT COUNT(*) AS total_items FROM l WHERE rn = 1 AND op <> 'DELETE'
