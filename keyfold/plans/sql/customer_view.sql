-- Customers of the snapshot.
WITH r AS (SELECT UNNEST(Item) FROM order_snapshot), c AS (SELECT customerId AS customer_id, name, email FROM r WHERE ENTITY_TYPE = 'CUSTOMER') SELECT * FROM c
