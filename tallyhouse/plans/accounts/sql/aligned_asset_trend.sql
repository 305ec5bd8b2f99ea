-- uses: assets_in_force
WITH grid AS (
  SELECT uid,
    unnest(generate_series(
      (min(ms) + 59999) // 60000 * 60000, (SELECT max(ms) FROM assets_in_force), 60000
    )) AS ts
  FROM assets_in_force
  GROUP BY uid
)
SELECT g.uid, g.ts, a.total_value AS asset, g.ts - a.ms AS age_ms
FROM grid g ASOF JOIN assets_in_force a ON g.uid = a.uid AND g.ts >= a.ms
