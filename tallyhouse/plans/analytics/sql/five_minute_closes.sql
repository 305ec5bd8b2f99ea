-- uses: usable_quotes
SELECT stock_id, epoch_ms(ts) // 300000 AS slot, arg_max(price, (ts, seq)) AS price
FROM usable_quotes
WHERE price > 0
GROUP BY stock_id, slot
