-- Netted CustomerOrder changes of 2025-11-20 00:00 to 20:00.
WITH p AS (SELECT PK, SK, arg_min_null(OldImage, (write_ts, seq)) AS OldImage, arg_max_null(NewImage, (write_ts, seq)) AS NewImage FROM order_log WHERE write_ts >= TIMESTAMP '2025-11-20 00:00:00' AND write_ts < TIMESTAMP '2025-11-20 20:00:00' GROUP BY PK, SK) SELECT * FROM p WHERE OldImage IS NOT NULL OR NewImage IS NOT NULL
