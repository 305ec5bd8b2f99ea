-- uses: complete_trades, quotes_in_force
SELECT t.*, price
FROM complete_trades t ASOF JOIN quotes_in_force q ON t.stock_id = q.stock_id AND t.ts >= q.ts
WHERE quantity <> 0
