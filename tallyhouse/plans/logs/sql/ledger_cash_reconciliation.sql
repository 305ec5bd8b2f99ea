-- uses: cash_records
WITH entries AS (
  SELECT * FROM ledger_log
  WHERE NOT is_delete AND uid IS NOT NULL AND inout_value IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1
),
moves AS (
  SELECT *, cash_value - lag(cash_value, 1, 0) OVER (PARTITION BY uid ORDER BY seq) AS move
  FROM cash_records
),
searched AS (
  SELECT id, e.uid, inout_value, e.ts, count(m.seq) AS candidates,
    arg_min(m.seq, (abs(epoch_ms(m.ts) - epoch_ms(e.ts)), m.seq))
      FILTER (abs(move - inout_value) < 0.005) AS cash_seq
  FROM entries e
  LEFT JOIN moves m
    ON e.uid = m.uid AND epoch_ms(m.ts) BETWEEN epoch_ms(e.ts) - 1000 AND epoch_ms(e.ts) + 1000
  GROUP BY ALL
)
SELECT id, uid, inout_value, ts,
  if(cash_seq IS NOT NULL, 'matched', if(candidates > 0, 'other_amount', 'no_cash_change'))
    AS status,
  cash_seq
FROM searched
