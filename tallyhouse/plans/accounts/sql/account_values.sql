-- uses: cash_records, position_records, quotes_in_force, first_quotes, net_inflow
WITH cash AS (SELECT uid, arg_max(cash_value, seq) AS amount FROM cash_records GROUP BY uid),
held AS (
  SELECT p.uid, sum(p.quantity * coalesce(q.price, f.price)) AS amount
  FROM (SELECT * FROM position_records QUALIFY seq = max(seq) OVER (PARTITION BY uid, stock_id)) p
  JOIN first_quotes f USING (stock_id)
  ASOF LEFT JOIN quotes_in_force q ON p.stock_id = q.stock_id AND p.ts >= q.ts
  GROUP BY p.uid
),
assets AS (
  SELECT uid, coalesce(cash.amount, 0) AS cash_value, coalesce(held.amount, 0) AS position_value
  FROM cash FULL JOIN held USING (uid)
)
SELECT uid, cash_value, position_value, cash_value + position_value AS total_value,
  coalesce(cash_value + position_value, 0) - coalesce(i.net_inflow, 0) AS profit_value
FROM assets FULL JOIN net_inflow i USING (uid)
