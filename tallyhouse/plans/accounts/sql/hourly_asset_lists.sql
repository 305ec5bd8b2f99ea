-- uses: assets_in_force
WITH grid AS (
  SELECT uid,
    unnest(generate_series(
      min(ms) // 3600000 * 3600000, (SELECT max(ms) FROM assets_in_force), 3600000
    )) AS start_ms
  FROM assets_in_force
  GROUP BY uid
)
SELECT make_timestamptz(start_ms * 1000) AS hour_start,
  list(total_value ORDER BY total_value) AS totals
FROM grid g ASOF JOIN assets_in_force a ON g.uid = a.uid AND g.start_ms + 3600000 > a.ms
GROUP BY start_ms
