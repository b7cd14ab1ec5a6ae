-- Change records with a new version and no old one.
SELECT * FROM order_log WHERE NewImage.PK IS NOT NULL AND OldImage.PK IS NULL
