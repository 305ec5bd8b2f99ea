-- uses: usable_quotes
SELECT stock_id, make_timestamptz((slot + 1) * 30000000) AS ts, arg_max(price, seq) AS price,
  max(seq) AS seq, count(*) AS quotes
FROM (SELECT *, epoch_ms(ts) // 30000 AS slot FROM usable_quotes)
GROUP BY stock_id, slot
