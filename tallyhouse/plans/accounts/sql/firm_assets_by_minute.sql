-- uses: assets_in_force
WITH grid AS (
  SELECT uid,
    unnest(generate_series(min(ms) // 60000 * 60000, (SELECT max(ms) FROM assets_in_force), 60000))
      AS start_ms
  FROM assets_in_force
  GROUP BY uid
)
SELECT make_timestamptz(start_ms * 1000) AS minute_start, count(*) AS accounts,
  fsum(a.cash_value) AS cash_value, fsum(a.position_value) AS position_value,
  fsum(a.total_value) AS total_value, count(*) FILTER (a.cash_value < 0) AS overdrawn_accounts,
  fsum(greatest(-a.cash_value, 0)) AS margin_debt
FROM grid g ASOF JOIN assets_in_force a ON g.uid = a.uid AND g.start_ms + 60000 > a.ms
GROUP BY start_ms
