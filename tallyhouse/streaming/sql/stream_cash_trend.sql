-- uses: cash_records
WITH changes AS (
  SELECT uid, epoch_ms(ts) AS ms, seq, cash_value AS value FROM cash_records WHERE NOT is_delete
)
SELECT uid, ts, value AS cash_value FROM (${trend_points})
