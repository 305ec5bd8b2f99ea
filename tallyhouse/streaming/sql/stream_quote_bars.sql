-- uses: usable_quotes
SELECT stock_id, make_timestamptz(epoch_ms(ts) // 60000 * 60000000) AS minute_start,
  arg_min(price, (ts, seq)) AS open_price, max(price) AS high_price, min(price) AS low_price,
  arg_max(price, (ts, seq)) AS close_price, count(*) AS quotes
FROM usable_quotes
WHERE price > 0
GROUP BY ALL
