-- The change log without personal data of customers whose last change is a delete.
WITH deleted AS (
    SELECT PK AS gone FROM order_log
    WHERE PK = SK AND PK LIKE 'CUSTOMER#%'
    GROUP BY PK
    HAVING arg_max({'image': NewImage IS NULL}, (write_ts, seq)).image
),
marked AS (
    SELECT DISTINCT l.*, d.gone IS NOT NULL AS redact
    FROM order_log l LEFT JOIN deleted d ON l.PK = d.gone AND l.PK = l.SK
)
SELECT PK, SK, write_ts, seq,
    CASE WHEN OldImage IS NULL THEN NULL WHEN redact THEN struct_update(OldImage, name := NULL::VARCHAR, email := NULL::VARCHAR) ELSE OldImage END AS OldImage,
    CASE WHEN NewImage IS NULL THEN NULL WHEN redact THEN struct_update(NewImage, name := NULL::VARCHAR, email := NULL::VARCHAR) ELSE NewImage END AS NewImage
FROM marked
