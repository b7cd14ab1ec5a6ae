-- CustomerOrder after the whole log, the snapshot being the version before every change.
WITH u AS (
  SELECT Item.PK AS PK, Item.SK AS SK, 0 AS src, NULL::TIMESTAMP AS write_ts, NULL::BIGINT AS seq, Item AS image
  FROM order_snapshot
  UNION ALL
  SELECT PK, SK, 1, write_ts, seq, NewImage FROM order_log
),
r AS (SELECT *, row_number() OVER (PARTITION BY PK, SK ORDER BY src DESC, write_ts DESC, seq DESC) AS rn FROM u)
SELECT UNNEST(image) FROM r WHERE rn = 1 AND image IS NOT NULL
