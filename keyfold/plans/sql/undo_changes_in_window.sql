-- CustomerOrder rows to bring back after the writes of 2025-11-15.
WITH marked AS (
    SELECT *, write_ts < TIMESTAMP '2025-11-16' AS inside FROM order_log WHERE write_ts >= TIMESTAMP '2025-11-15'
),
per_key AS (
    SELECT PK, SK, bool_or(NOT inside) AS later,
        (arg_min({'i': OldImage}, (write_ts, seq)) FILTER (WHERE inside)).i AS earlier,
        (arg_max({'i': NewImage}, (write_ts, seq)) FILTER (WHERE inside)).i AS after
    FROM marked GROUP BY PK, SK HAVING bool_or(inside)
)
SELECT PK, SK, CASE WHEN later THEN 'conflict' WHEN earlier IS NULL THEN 'remove' ELSE 'restore' END AS action, earlier
FROM per_key WHERE earlier IS DISTINCT FROM after
