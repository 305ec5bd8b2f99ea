-- uses: log_clocks
-- What the job gives when all records arrive in one micro-batch.
WITH punctual_cash AS (
  SELECT r.* FROM cash_log r JOIN log_clocks USING (log_partition, seq)
  WHERE feed = 'cash' AND coalesce(clock <= ts + INTERVAL 10 SECONDS, true)
),
punctual_positions AS (
  SELECT r.* FROM position_log r JOIN log_clocks USING (log_partition, seq)
  WHERE feed = 'positions' AND coalesce(clock <= ts + INTERVAL 10 SECONDS, true)
),
punctual_quotes AS (
  SELECT r.* FROM quote_log r JOIN log_clocks USING (log_partition, seq)
  WHERE feed = 'quotes' AND coalesce(clock <= ts + INTERVAL 10 SECONDS, true)
),
assets AS (
  WITH cash_log AS (FROM punctual_cash),
  position_log AS (FROM punctual_positions),
  quote_log AS (FROM punctual_quotes),
  changed AS (
    SELECT uid, arg_max(ts, seq) AS ts FROM cash_log GROUP BY uid
    UNION ALL
    SELECT uid, arg_max(ts, seq) FROM position_log SEMI JOIN (${usable_quotes}) USING (stock_id)
    GROUP BY uid, stock_id
  )
  FROM (${account_values}) JOIN (SELECT uid, max(ts) AS ts FROM changed GROUP BY uid) USING (uid)
),
late AS (
  SELECT uid FROM (FROM cash_log EXCEPT FROM punctual_cash)
  UNION ALL
  SELECT uid FROM (FROM position_log EXCEPT FROM punctual_positions)
)
SELECT uid, cash_value, position_value, total_value, ts, coalesce(records, 0) AS late_records,
  (SELECT count(*) FROM (FROM quote_log EXCEPT FROM punctual_quotes)) AS late_quotes
FROM assets FULL JOIN (SELECT uid, count(*) AS records FROM late GROUP BY uid) USING (uid)
