-- uses: complete_trades, quotes_in_force, cash_in_force, positions_in_force
WITH priced AS (
  SELECT trade_id, price, t.quantity * price AS trade_value,
    coalesce(cash_value, 0) AS cash_before, coalesce(p.quantity, 0) AS quantity_before
  FROM complete_trades t
  ASOF JOIN quotes_in_force q ON t.stock_id = q.stock_id AND t.ts >= q.ts
  ASOF LEFT JOIN cash_in_force c ON t.uid = c.uid AND t.ts > c.ts
  ASOF LEFT JOIN positions_in_force p ON t.uid = p.uid AND t.stock_id = p.stock_id AND t.ts > p.ts
)
SELECT trade_id, uid, stock_id, quantity,
  CASE
    WHEN uid IS NULL OR stock_id IS NULL OR quantity IS NULL THEN 'invalid'
    ELSE if(price IS NULL, 'unpriced', 'priced')
  END AS status,
  price, trade_value, cash_before, quantity_before
FROM (SELECT DISTINCT * FROM trade_journal) LEFT JOIN priced USING (trade_id)
