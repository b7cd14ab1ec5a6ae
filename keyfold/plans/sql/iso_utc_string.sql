-- Write times as ISO instants.
SELECT seq, write_ts, strftime(write_ts, '%Y-%m-%dT%H:%M:%S.%gZ') AS iso FROM order_log
