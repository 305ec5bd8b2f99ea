-- uses: cash_records
WITH runs AS (
  SELECT *, count(*) FILTER (cash_value >= 0) OVER in_time AS run, lead(ts) OVER in_time AS next_ts
  FROM cash_records
  WINDOW in_time AS (PARTITION BY uid ORDER BY ts, seq)
)
SELECT uid, first(seq ORDER BY ts, seq) AS first_seq, min(ts) AS started_at,
  last(next_ts ORDER BY ts, seq) AS ended_at,
  epoch_ms(coalesce(ended_at, (SELECT max(ts) FROM cash_log))) - epoch_ms(started_at)
    AS duration_ms,
  min(cash_value) AS lowest_cash, count(*) AS records
FROM runs
WHERE cash_value < 0
GROUP BY uid, run
