-- uses: cash_records, cash_in_force
WITH cutoffs AS (
  SELECT range((epoch_ms(min(ts)) // 3600000 + 1) * 3600000, epoch_ms(max(ts)), 3600000)[-2:] AS ms
  FROM cash_log
),
candidates AS (
  SELECT uid, make_timestamptz(unnest((SELECT ms FROM cutoffs)) * 1000) AS cutoff
  FROM (SELECT DISTINCT uid FROM cash_log)
)
SELECT e.uid, cutoff, c.cash_value,
  EXISTS (
    FROM cash_records r
    WHERE r.uid = e.uid AND r.cash_value < 0 AND r.ts >= cutoff AND r.ts < cutoff + INTERVAL 1 HOUR
  ) AS went_negative
FROM candidates e ASOF JOIN cash_in_force c ON e.uid = c.uid AND e.cutoff > c.ts
WHERE c.cash_value >= 0
