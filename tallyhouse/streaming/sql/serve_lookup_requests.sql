-- uses: backfill_account_tables, asset_trend_job, profit_trend_job
WITH points AS (
  SELECT 'asset_trend' AS kind, uid, ts, asset AS amount FROM asset_trend_job
  UNION ALL
  SELECT 'profit_trend', uid, ts, profit FROM profit_trend_job
),
series AS (
  SELECT request_id, list(p.ts ORDER BY p.ts) AS point_times,
    list(amount ORDER BY p.ts) AS point_values
  FROM lookup_requests JOIN points p USING (kind, uid)
  WHERE p.ts BETWEEN start_ts AND end_ts
  GROUP BY request_id
)
SELECT request_id, kind, r.uid,
  CASE
    WHEN r.uid IS NULL OR kind NOT IN ('asset', 'profit', 'asset_trend', 'profit_trend')
      OR (kind LIKE '%trend' AND (start_ts IS NULL OR end_ts IS NULL)) THEN 'invalid'
    WHEN coalesce(a.total_value, p.profit_value, point_values[1]) IS NULL THEN 'empty'
    ELSE 'found'
  END AS status,
  a.cash_value, a.position_value, a.total_value, p.profit_value, point_times, point_values
FROM lookup_requests r
LEFT JOIN series USING (request_id)
LEFT JOIN backfill_account_tables a ON a.uid = if(kind = 'asset', r.uid, NULL)
LEFT JOIN backfill_account_tables p ON p.uid = if(kind = 'profit', r.uid, NULL)
