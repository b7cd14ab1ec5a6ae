-- Keys where the snapshot and the state rebuilt from the log differ.
WITH r AS (
  SELECT PK, SK, NewImage AS image, row_number() OVER (PARTITION BY PK, SK ORDER BY write_ts DESC, seq DESC) AS rn
  FROM order_log
),
s AS (SELECT PK, SK, image FROM r WHERE rn = 1 AND image IS NOT NULL),
n AS (SELECT Item.PK AS PK, Item.SK AS SK, Item AS image FROM order_snapshot)
SELECT COALESCE(n.PK, s.PK) AS PK, COALESCE(n.SK, s.SK) AS SK,
       CASE WHEN s.image IS NULL THEN 'only_snapshot' WHEN n.image IS NULL THEN 'only_log' ELSE 'different' END AS status
FROM n FULL OUTER JOIN s ON n.PK = s.PK AND n.SK = s.SK
WHERE s.image IS NULL OR n.image IS NULL OR n.image IS DISTINCT FROM s.image
