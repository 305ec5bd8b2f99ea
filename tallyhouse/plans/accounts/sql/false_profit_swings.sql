-- uses: user_profit_job
WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY uid ORDER BY ts) AS turn FROM user_profit_job
)
SELECT p.uid, p.ts, coalesce(b.profit_value, 0) AS profit_before,
  p.profit_value - profit_before AS swing, a.profit_value AS profit_after,
  epoch_ms(a.ts) - epoch_ms(p.ts) AS shown_ms
FROM numbered p
JOIN numbered a ON a.uid = p.uid AND a.turn = p.turn + 1
LEFT JOIN numbered b ON b.uid = p.uid AND b.turn = p.turn - 1
WHERE shown_ms <= 21000 AND abs(swing) > 0.005
  AND abs(profit_after - profit_before) <= 0.01 * abs(swing)
