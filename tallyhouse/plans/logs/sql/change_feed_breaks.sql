-- uses: interpreted_events
WITH chained AS (
  SELECT *, before_row AS b, lag(after_row) OVER by_key AS a, lag(seq) OVER by_key AS previous_seq,
    lag(op, 1, 'd') OVER by_key <> 'd' AS is_live
  FROM interpreted_events
  WHERE is_valid
  WINDOW by_key AS (PARTITION BY source_table, coalesce(id, uid), stock_id ORDER BY seq)
)
SELECT seq, source_table, op,
  CASE
    WHEN op = 'c' AND is_live THEN 'already_there'
    WHEN op IN ('r', 'c') THEN NULL
    WHEN NOT is_live THEN 'missing_row'
    WHEN b IS NULL THEN 'no_before'
    WHEN CASE source_table
      WHEN 'cash' THEN (b.uid, b.cash_value) IS DISTINCT FROM (a.uid, a.cash_value)
      WHEN 'quotes' THEN (b.stock_id, b.price) IS DISTINCT FROM (a.stock_id, a.price)
      WHEN 'positions'
        THEN (b.uid, b.stock_id, b.quantity) IS DISTINCT FROM (a.uid, a.stock_id, a.quantity)
      ELSE (b.id, b.uid, b.inout_type, b.inout_value)
        IS DISTINCT FROM (a.id, a.uid, a.inout_type, a.inout_value)
    END THEN 'before_differs'
  END AS problem,
  previous_seq
FROM chained
WHERE problem IS NOT NULL
UNION ALL
SELECT seq, source_table, op, 'invalid', NULL FROM interpreted_events WHERE NOT is_valid
