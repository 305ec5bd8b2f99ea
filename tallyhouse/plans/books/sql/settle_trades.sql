-- uses: accepted_trades, cash_table, position_table
SELECT 'cash' AS book, uid, '' AS stock_id,
  coalesce(coalesce(cash_value, 0) - sum(quantity * price), cash_value) AS balance,
  count(trade_id) AS trades
FROM cash_table LEFT JOIN accepted_trades USING (uid)
GROUP BY uid, cash_value
UNION ALL
SELECT 'position', uid, stock_id, coalesce(coalesce(p.quantity, 0) + sum(t.quantity), p.quantity),
  count(trade_id)
FROM position_table p LEFT JOIN accepted_trades t USING (uid, stock_id)
GROUP BY uid, stock_id, p.quantity
