-- uses: stream_quote_bars
WITH moves AS (
  SELECT a.stock_id, ln(a.close_price / b.close_price) AS own,
    median(own) OVER (PARTITION BY a.minute_start) AS market
  FROM stream_quote_bars a
  JOIN stream_quote_bars b
    ON a.stock_id = b.stock_id AND epoch_ms(a.minute_start) = epoch_ms(b.minute_start) + 60000
)
SELECT stock_id, count(*) AS return_count, stddev_samp(own) AS volatility,
  if(count(DISTINCT market) > 1, regr_slope(own, market), NULL) AS beta
FROM moves
GROUP BY stock_id
HAVING count(*) >= 10
