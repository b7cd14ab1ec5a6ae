-- The Item table after applying every write in (write_ts, seq) order.
WITH l AS (
  SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY write_ts DESC, seq DESC) AS rn FROM item_writes
)
SELECT item_id AS itemId, category, name, price FROM l WHERE rn = 1 AND op <> 'DELETE'
