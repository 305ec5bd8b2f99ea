SELECT uid, stock_id, uid || '-' || stock_id AS position_key, quantity, seq, ts,
  seq = max(seq) OVER (PARTITION BY uid, stock_id) AS is_add
FROM position_log
QUALIFY NOT is_delete
  AND row_number() OVER (PARTITION BY uid, stock_id ORDER BY is_delete, seq DESC) = 1
