SELECT * FROM cash_log
QUALIFY max(ts) OVER (PARTITION BY log_partition ORDER BY seq, ts) <= ts + INTERVAL 10 SECONDS
