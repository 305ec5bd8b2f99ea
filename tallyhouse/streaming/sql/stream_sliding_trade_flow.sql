-- uses: complete_trades
SELECT stock_id, make_timestamptz((epoch_ms(ts) // 60000 + ahead) * 60000000) AS window_end,
  count(*) AS trades, count(DISTINCT uid) AS traders, sum(greatest(quantity, 0)) AS bought,
  sum(greatest(-quantity, 0)) AS sold
FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS ahead FROM complete_trades)
GROUP BY ALL
