WITH gaps AS (
  SELECT *, epoch_ms(ts) - lag(epoch_ms(ts)) OVER (PARTITION BY uid ORDER BY ts) AS gap
  FROM (SELECT DISTINCT * FROM cash_log)
),
bursts AS (
  SELECT *, count(*) FILTER (gap > 1000) OVER (PARTITION BY uid ORDER BY ts) AS burst FROM gaps
)
SELECT uid, max(ts) + INTERVAL 1 SECOND AS ts, max(seq) AS seq,
  arg_max(is_delete, seq) AS is_delete, arg_max_null(cash_value, seq) AS cash_value,
  count(*) AS records
FROM bursts
GROUP BY uid, burst
