WITH deliveries AS (
  SELECT 'position_log' AS log_name, log_partition, uid AS number, stock_id, seq, ts, is_delete,
    quantity AS amount
  FROM position_log
  UNION ALL SELECT 'cash_log', log_partition, uid, '', seq, ts, is_delete, cash_value FROM cash_log
  UNION ALL SELECT 'quote_log', log_partition, 0, stock_id, seq, ts, is_delete, price FROM quote_log
  UNION ALL
  SELECT 'ledger_log', log_partition, id, '', seq, ts, is_delete, inout_value FROM ledger_log
),
timed AS (
  SELECT *, greatest(epoch_ms(max(ts) OVER earlier) - epoch_ms(ts), 0) AS late_ms
  FROM (SELECT *, count(*) AS copies FROM deliveries GROUP BY ALL)
  WINDOW earlier AS (
    PARTITION BY log_name, log_partition ORDER BY seq
    RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
  )
)
SELECT log_name, log_partition, CAST(sum(copies) AS BIGINT) AS delivered, count(*) AS records,
  count(DISTINCT (number, stock_id)) AS distinct_keys, count(*) FILTER (is_delete) AS deletes,
  count(*) FILTER (NOT is_delete AND amount IS NULL) AS null_amounts,
  count(*) FILTER (late_ms > 0) AS late_records, max(late_ms) AS max_late_ms
FROM timed
GROUP BY log_name, log_partition
