-- uses: cash_in_force, positions_in_force, quotes_in_force
-- Values a table "moments" (uid, ts), which the including statement has to provide.
WITH held AS (
  SELECT m.uid, m.ts, sum(p.quantity * q.price) AS amount
  FROM (SELECT * FROM moments JOIN (SELECT DISTINCT uid, stock_id FROM position_log) USING (uid)) m
  ASOF JOIN positions_in_force p ON m.uid = p.uid AND m.stock_id = p.stock_id AND m.ts >= p.ts
  ASOF LEFT JOIN quotes_in_force q ON m.stock_id = q.stock_id AND m.ts >= q.ts
  GROUP BY m.uid, m.ts
),
cash AS (
  SELECT m.uid, m.ts, c.cash_value AS amount
  FROM moments m ASOF JOIN cash_in_force c ON m.uid = c.uid AND m.ts >= c.ts
)
SELECT uid, ts, coalesce(cash.amount, 0) AS cash_value, coalesce(held.amount, 0) AS position_value,
  cash_value + position_value AS total_value
FROM cash FULL JOIN held USING (uid, ts)
