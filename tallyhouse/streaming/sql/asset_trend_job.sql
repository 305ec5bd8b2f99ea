-- uses: user_asset_job
WITH changes AS (
  SELECT uid, epoch_ms(ts) // 10000 * 10000 + 10000 AS ms, epoch_ms(max(ts)) AS seq,
    arg_max(total_value, ts) AS value
  FROM user_asset_job
  GROUP BY uid, ms
)
SELECT uid, ts, value AS asset FROM (${trend_points})
