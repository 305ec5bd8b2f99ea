-- uses: open_holdings, quotes_in_force, first_quotes, current_prices
SELECT h.stock_id, count(*) AS holders, sum(quantity) AS net_quantity, c.price,
  net_quantity * c.price AS market_value, sum(quantity * coalesce(q.price, f.price)) AS book_value,
  market_value - book_value AS drift
FROM open_holdings h
ASOF LEFT JOIN quotes_in_force q ON h.stock_id = q.stock_id AND h.ts >= q.ts
LEFT JOIN first_quotes f ON h.stock_id = f.stock_id
LEFT JOIN current_prices c ON h.stock_id = c.stock_id
GROUP BY h.stock_id, c.price
