-- Change records delivered more than once.
SELECT seq, any_value(PK) AS PK, any_value(SK) AS SK, COUNT(*) AS copies
FROM order_log GROUP BY seq HAVING COUNT(*) > 1
