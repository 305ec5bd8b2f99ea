-- uses: complete_trades
WITH lags AS (
  SELECT trade_id, uid,
    (
      SELECT epoch_ms(min(c.ts)) FROM cash_log c
      WHERE NOT c.is_delete AND c.uid = t.uid AND c.ts BETWEEN t.ts AND t.deadline
    ) - epoch_ms(t.ts) AS cash_lag_ms,
    (
      SELECT epoch_ms(min(p.ts)) FROM position_log p
      WHERE NOT p.is_delete AND p.uid = t.uid AND p.stock_id = t.stock_id
        AND p.ts BETWEEN t.ts AND t.deadline
    ) - epoch_ms(t.ts) AS position_lag_ms
  FROM (SELECT *, ts + INTERVAL 5 SECONDS AS deadline FROM complete_trades) t
)
SELECT *,
  CASE
    WHEN cash_lag_ms IS NULL THEN if(position_lag_ms IS NULL, 'neither', 'position_only')
    ELSE if(position_lag_ms IS NULL, 'cash_only', 'both')
  END AS status
FROM lags
