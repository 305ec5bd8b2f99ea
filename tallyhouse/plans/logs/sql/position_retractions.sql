WITH records AS (
  SELECT *, lead(seq) OVER by_key AS next_seq, lead(ts) OVER by_key AS next_ts
  FROM (SELECT DISTINCT * FROM position_log)
  WINDOW by_key AS (PARTITION BY uid, stock_id ORDER BY seq)
  QUALIFY NOT is_delete
)
SELECT uid, stock_id, seq AS cause_seq, true AS is_add, quantity, seq, ts FROM records
UNION ALL
SELECT uid, stock_id, next_seq, false, quantity, seq, next_ts FROM records
WHERE next_seq IS NOT NULL
