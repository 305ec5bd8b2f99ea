-- uses: asset_trend_job
SELECT request_id, uid, t.ts, asset
FROM lookup_requests JOIN asset_trend_job t USING (uid)
WHERE kind = 'asset_trend' AND t.ts BETWEEN start_ts AND end_ts
