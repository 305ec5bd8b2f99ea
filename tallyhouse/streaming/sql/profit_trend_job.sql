-- uses: user_profit_job
WITH changes AS (
  SELECT uid, epoch_ms(ts) // 1000 * 1000 + 1000 AS ms, epoch_ms(max(ts)) AS seq,
    arg_max(profit_value, ts) AS value
  FROM user_profit_job
  GROUP BY uid, ms
)
SELECT uid, ts, value AS profit FROM (${trend_points})
