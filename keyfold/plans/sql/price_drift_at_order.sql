-- Each new order line's price against the catalog price in force when it was written.
WITH lines AS (
  SELECT DISTINCT ON (seq) seq, write_ts, NewImage.orderId AS orderId, NewImage.itemId AS itemId,
         NewImage.price AS line_price
  FROM order_log WHERE OldImage IS NULL AND NewImage.ENTITY_TYPE = 'ORDER_ITEM'
),
m AS (
  SELECT l.seq, arg_max_null({'op': w.op, 'price': w.price}, (w.write_ts, w.seq)) AS st
  FROM lines l JOIN item_writes w ON w.item_id = l.itemId AND w.write_ts <= l.write_ts
  GROUP BY l.seq
)
SELECT l.seq, l.orderId, l.itemId, l.line_price,
       CASE WHEN m.st.op <> 'DELETE' THEN m.st.price END AS catalog_price,
       CAST(l.line_price - CASE WHEN m.st.op <> 'DELETE' THEN m.st.price END AS DECIMAL(11,2)) AS diff
FROM lines l LEFT JOIN m ON m.seq = l.seq
