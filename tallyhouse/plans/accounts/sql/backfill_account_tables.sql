-- uses: user_asset_job, user_profit_job, asset_trend_job, profit_trend_job
SELECT uid, cash_value, position_value, total_value, a.ts AS asset_ts, profit_value,
  p.ts AS profit_ts, coalesce(x.points, 0) AS asset_points, coalesce(y.points, 0) AS profit_points,
  x.peak AS peak_asset, y.peak AS peak_profit
FROM (FROM user_profit_job QUALIFY ts = max(ts) OVER (PARTITION BY uid)) p
LEFT JOIN (FROM user_asset_job QUALIFY ts = max(ts) OVER (PARTITION BY uid)) a USING (uid)
LEFT JOIN (SELECT uid, count(*) AS points, max(asset) AS peak FROM asset_trend_job GROUP BY uid) x
  USING (uid)
LEFT JOIN (SELECT uid, count(*) AS points, max(profit) AS peak FROM profit_trend_job GROUP BY uid) y
  USING (uid)
