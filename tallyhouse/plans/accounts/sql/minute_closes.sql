-- uses: asset_history
SELECT uid, make_timestamptz(epoch_ms(ts) // 60000 * 60000000) AS minute_start,
  arg_max(total_value, version) AS total_value
FROM asset_history
GROUP BY ALL
