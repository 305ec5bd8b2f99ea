-- uses: asset_trend_job
SELECT uid, bucket_minutes, ts - ts % (bucket_minutes * 60000) AS bucket_ts,
  arg_min(asset, ts) AS open_asset, max(asset) AS high_asset, min(asset) AS low_asset,
  arg_max(asset, ts) AS close_asset, count(*) AS points
FROM (SELECT *, unnest([15, 60, 1440]) AS bucket_minutes FROM asset_trend_job)
GROUP BY ALL
