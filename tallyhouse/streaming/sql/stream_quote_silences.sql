-- uses: usable_quotes
SELECT stock_id, ts AS silent_from, price AS last_price,
  lead(ts) OVER (PARTITION BY stock_id ORDER BY ts, seq) AS resumed_at,
  epoch_ms(coalesce(resumed_at, max(ts) OVER ())) - epoch_ms(ts) AS silent_ms
FROM usable_quotes
QUALIFY silent_ms > 300000
