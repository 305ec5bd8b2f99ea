WITH gaps AS (
  SELECT *, epoch_ms(ts) - lag(epoch_ms(ts)) OVER (PARTITION BY uid, stock_id ORDER BY ts) AS gap
  FROM (SELECT DISTINCT * FROM position_log)
),
bursts AS (
  SELECT *, count(*) FILTER (gap > 1000) OVER (PARTITION BY uid, stock_id ORDER BY ts) AS burst
  FROM gaps
)
SELECT uid, stock_id, max(ts) + INTERVAL 1 SECOND AS ts, max(seq) AS seq,
  arg_max(is_delete, seq) AS is_delete, arg_max_null(quantity, seq) AS quantity, count(*) AS records
FROM bursts
GROUP BY uid, stock_id, burst
