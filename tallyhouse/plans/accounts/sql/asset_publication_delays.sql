-- uses: cash_records, user_asset_job
WITH effective AS (
  SELECT uid, epoch_ms(ts) AS ms FROM cash_records
  QUALIFY NOT (is_delete AND lag(is_delete, 1, true) OVER (PARTITION BY uid ORDER BY seq))
),
burst_ends AS (
  SELECT * FROM effective
  QUALIFY coalesce(lead(ms) OVER (PARTITION BY uid ORDER BY ms) - ms > 1000, true)
),
waits AS (
  SELECT uid, min(epoch_ms(ts)) - ms AS delay
  FROM burst_ends JOIN user_asset_job USING (uid)
  WHERE epoch_ms(ts) > ms + 1000
  GROUP BY uid, ms
)
SELECT uid, count(*) AS cash_changes, avg(delay) AS mean_delay_ms, max(delay) AS longest_delay_ms,
  count(*) FILTER (delay > 60000) AS slow_changes
FROM waits
GROUP BY uid
