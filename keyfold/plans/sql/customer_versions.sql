-- Customer name and e-mail versions as validity intervals.
WITH c AS (
  SELECT DISTINCT ON (seq) * FROM order_log WHERE PK = SK AND starts_with(PK, 'CUSTOMER#')
),
v AS (
  SELECT substr(PK, 10) AS customer_id, seq, NewImage, write_ts,
         lead(write_ts) OVER (PARTITION BY PK ORDER BY write_ts, seq) AS valid_to
  FROM c
)
SELECT customer_id, seq, NewImage.name AS name, NewImage.email AS email, write_ts AS valid_from, valid_to
FROM v WHERE NewImage IS NOT NULL
