-- Stored instants of the snapshot with their UTC day.
WITH r AS (SELECT UNNEST(Item) FROM order_snapshot) SELECT PK, SK, date, CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z') THEN CAST(TRY_CAST(substr(date, 1, 23) AS TIMESTAMP) AS DATE) END AS order_date FROM r
