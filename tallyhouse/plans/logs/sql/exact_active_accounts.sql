SELECT ['stock_hour', 'stock', 'hour', 'all'][grouping(stock_id, hour_start) + 1] AS grain,
  stock_id, hour_start, count(DISTINCT uid) AS accounts
FROM (
  SELECT *, make_timestamptz(epoch_ms(ts) // 3600000 * 3600000000) AS hour_start FROM position_log
)
GROUP BY CUBE (stock_id, hour_start)
