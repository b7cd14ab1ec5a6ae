-- The single-table snapshot as typed customer, order and line rows.
WITH r AS (SELECT UNNEST(Item) FROM order_snapshot)
SELECT PK, SK,
       CASE ENTITY_TYPE WHEN 'CUSTOMER' THEN 'customer' WHEN 'ORDER' THEN 'order' ELSE 'order_line' END AS entity,
       CASE WHEN ENTITY_TYPE IN ('CUSTOMER', 'ORDER') THEN customerId END AS customer_id,
       CASE WHEN ENTITY_TYPE IN ('ORDER', 'ORDER_ITEM') THEN orderId END AS order_id,
       CASE WHEN ENTITY_TYPE = 'ORDER_ITEM' THEN itemId END AS item_id,
       CASE WHEN ENTITY_TYPE = 'CUSTOMER' THEN name END AS name,
       CASE WHEN ENTITY_TYPE = 'CUSTOMER' THEN email END AS email,
       CASE WHEN ENTITY_TYPE = 'ORDER_ITEM' THEN itemName END AS item_name,
       CASE WHEN ENTITY_TYPE = 'ORDER_ITEM' THEN price END AS price,
       CASE WHEN ENTITY_TYPE = 'ORDER_ITEM' THEN quantity END AS quantity,
       CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z')
            THEN TRY_CAST(substr(date, 1, 23) AS TIMESTAMP) END AS created_at
FROM r WHERE ENTITY_TYPE IN ('CUSTOMER', 'ORDER', 'ORDER_ITEM')
