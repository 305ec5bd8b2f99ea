-- uses: ledger_table
WITH calls AS (
  SELECT *, row_number() OVER (ORDER BY ts, call_id) AS turn
  FROM (SELECT DISTINCT * FROM ledger_calls)
  WHERE id IS NOT NULL AND inout_value IS NOT NULL AND length(inout_type) <= 32
),
entries AS (
  SELECT * FROM (
    SELECT id, uid, inout_type, inout_value, 'opening' AS origin, 0 AS turn FROM ledger_table
    UNION ALL
    SELECT id, uid, inout_type, inout_value, 'added', turn FROM calls
    WHERE call_type = 'add' AND uid IS NOT NULL
  )
  QUALIFY turn = min(turn) OVER (PARTITION BY id)
)
SELECT e.id, e.uid, coalesce(arg_max(c.inout_type, c.turn), e.inout_type) AS inout_type,
  coalesce(arg_max(c.inout_value, c.turn), e.inout_value) AS inout_value, origin,
  count(c.turn) AS amendments
FROM entries e LEFT JOIN calls c ON c.id = e.id AND c.call_type = 'amend' AND c.turn > e.turn
GROUP BY e.id, e.uid, e.inout_type, e.inout_value, origin
