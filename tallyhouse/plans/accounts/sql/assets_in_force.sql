-- uses: asset_history
SELECT *, epoch_ms(ts) AS ms FROM asset_history
QUALIFY version = max(version) OVER (PARTITION BY uid, ts)
