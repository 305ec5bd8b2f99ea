-- uses: marked_asset_trend
WITH falls AS MATERIALIZED (
  SELECT uid, ts, round(total_value, 6) AS amount,
    max(amount) OVER (PARTITION BY uid ORDER BY ts) AS peak, round(peak - amount, 6) AS fall
  FROM marked_asset_trend
),
troughs AS (
  SELECT * FROM falls WHERE fall > 0
  QUALIFY row_number() OVER (PARTITION BY uid ORDER BY fall DESC, ts) = 1
)
SELECT uid, coalesce(t.fall, 0) AS max_drawdown, t.peak AS peak_value,
  min(f.ts) FILTER (f.amount = t.peak) AS peak_ts, t.ts AS trough_ts,
  min(f.ts) FILTER (f.ts > t.ts AND f.amount >= t.peak) AS recovered_ts
FROM falls f LEFT JOIN troughs t USING (uid)
GROUP BY uid, t.fall, t.peak, t.ts
