-- uses: usable_quotes, position_records
WITH moves AS (
  SELECT stock_id, ts, price - lag(price) OVER (PARTITION BY stock_id ORDER BY ts, seq) AS move
  FROM usable_quotes
),
spans AS (
  SELECT *, lead(ts, 1, 'infinity') OVER (PARTITION BY uid, stock_id ORDER BY ts, seq) AS until
  FROM position_records
  WHERE stock_id IN (SELECT stock_id FROM moves)
)
SELECT uid, s.stock_id, coalesce(sum(greatest(quantity, 0) * move), 0) AS long_gain,
  coalesce(sum(least(quantity, 0) * move), 0) AS short_gain, long_gain + short_gain AS price_gain
FROM spans s LEFT JOIN moves m ON s.stock_id = m.stock_id AND m.ts > s.ts AND m.ts <= s.until
GROUP BY uid, s.stock_id
