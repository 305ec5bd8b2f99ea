-- uses: marked_asset_trend, ledger_table
WITH valuations AS (
  SELECT * FROM marked_asset_trend
  QUALIFY epoch_ms(ts) % 3600000 = 0
    OR ts IN (min(ts) OVER (PARTITION BY uid), max(ts) OVER (PARTITION BY uid))
),
spans AS (
  SELECT *, lag(ts) OVER in_time AS since, lag(total_value) OVER in_time AS opening
  FROM valuations
  WINDOW in_time AS (PARTITION BY uid ORDER BY ts)
),
factors AS (
  SELECT s.uid, opening, (total_value - coalesce(sum(inout_value), 0)) / opening AS factor
  FROM spans s
  LEFT JOIN ledger_table f ON s.uid = f.uid AND f.first_ts > s.since AND f.first_ts <= s.ts
  GROUP BY s.uid, s.ts, opening, total_value
)
SELECT uid, count(*) FILTER (opening >= 0.005) AS periods,
  count(*) FILTER (opening < 0.005) AS skipped, product(factor) FILTER (opening >= 0.005) AS growth
FROM factors
GROUP BY uid
