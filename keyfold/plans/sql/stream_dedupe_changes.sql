-- The change log with each seq once.
SELECT * FROM (SELECT DISTINCT ON (seq) * FROM order_log)
