-- uses: open_holdings
SELECT stock_id, CAST(row_number() OVER by_size AS INTEGER) AS place, uid, quantity,
  quantity / sum(quantity) OVER (PARTITION BY stock_id) AS held_share,
  sum(quantity) OVER by_size / sum(quantity) OVER (PARTITION BY stock_id) AS cumulative_share
FROM open_holdings
WHERE quantity > 0
WINDOW by_size AS (PARTITION BY stock_id ORDER BY quantity DESC, uid)
QUALIFY place <= 10
