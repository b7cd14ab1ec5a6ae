-- The log with each key's history up to 2025-11-01 folded into one insert of its state then.
WITH e AS (
  SELECT *, row_number() OVER (PARTITION BY PK, SK ORDER BY write_ts DESC, seq DESC) AS rn
  FROM order_log WHERE write_ts <= TIMESTAMP '2025-11-01 00:00:00'
),
l AS (
  SELECT *, row_number() OVER (PARTITION BY seq) AS rn FROM order_log WHERE write_ts > TIMESTAMP '2025-11-01 00:00:00'
)
SELECT PK, SK, write_ts, seq, CAST(NULL AS STRUCT(PK VARCHAR, SK VARCHAR, customerId VARCHAR, date VARCHAR,
       ENTITY_TYPE VARCHAR, orderId VARCHAR, email VARCHAR, name VARCHAR, itemId VARCHAR, itemName VARCHAR,
       price DECIMAL(10,2), quantity DECIMAL(10,0))) AS OldImage, NewImage
FROM e WHERE rn = 1 AND NewImage IS NOT NULL
UNION ALL
SELECT PK, SK, write_ts, seq, OldImage, NewImage FROM l WHERE rn = 1
