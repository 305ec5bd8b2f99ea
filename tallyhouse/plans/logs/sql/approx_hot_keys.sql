WITH traffic AS (
  SELECT 'position_log.stock_id' AS feed, stock_id AS hot_key FROM position_log
  UNION ALL SELECT 'quote_log.stock_id', stock_id FROM quote_log
  UNION ALL SELECT 'cash_log.uid', CAST(uid AS VARCHAR) FROM cash_log
  UNION ALL SELECT 'position_log.uid', CAST(uid AS VARCHAR) FROM position_log
  UNION ALL SELECT 'ledger_log.uid', CAST(uid AS VARCHAR) FROM ledger_log WHERE uid IS NOT NULL
)
SELECT feed, hot_key, count(*) AS estimated_rows,
  CAST(sum(count(*)) OVER (PARTITION BY feed) AS BIGINT) AS feed_rows
FROM traffic
GROUP BY feed, hot_key
QUALIFY estimated_rows * 100 >= feed_rows
