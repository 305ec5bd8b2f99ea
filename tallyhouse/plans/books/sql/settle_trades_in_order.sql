-- uses: accepted_trades, cash_table, position_table
SELECT trade_id, uid, stock_id, t.quantity, price,
  coalesce(cash_value, 0) - sum(t.quantity * price) OVER (PARTITION BY uid ORDER BY t.ts, trade_id)
    AS cash_after,
  coalesce(p.quantity, 0)
    + sum(t.quantity) OVER (PARTITION BY uid, stock_id ORDER BY t.ts, trade_id) AS quantity_after
FROM accepted_trades t
LEFT JOIN cash_table USING (uid)
LEFT JOIN position_table p USING (uid, stock_id)
