-- Order customer and date versions as validity intervals.
WITH c AS (SELECT DISTINCT ON (seq) * FROM order_log WHERE starts_with(SK, 'ORDER#')),
v AS (
  SELECT substr(SK, 7) AS order_id, seq, NewImage, write_ts,
         lead(write_ts) OVER (PARTITION BY substr(SK, 7) ORDER BY write_ts, seq) AS valid_to
  FROM c
)
SELECT order_id, seq, NewImage.customerId AS customer_id, NewImage.date AS date, write_ts AS valid_from, valid_to
FROM v WHERE NewImage IS NOT NULL
