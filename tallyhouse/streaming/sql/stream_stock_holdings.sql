-- uses: open_holdings
SELECT stock_id, count(*) FILTER (quantity > 0) AS long_holders,
  count(*) FILTER (quantity < 0) AS short_holders, sum(greatest(quantity, 0)) AS long_quantity,
  sum(greatest(-quantity, 0)) AS short_quantity
FROM (SELECT DISTINCT stock_id FROM position_log) LEFT JOIN open_holdings USING (stock_id)
GROUP BY stock_id
