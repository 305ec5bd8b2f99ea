-- uses: open_holdings, current_prices
WITH weights AS (
  SELECT *, abs(quantity) * price AS exposure,
    exposure / sum(exposure) OVER (PARTITION BY uid) AS weight,
    row_number() OVER (PARTITION BY uid ORDER BY round(exposure, 6) DESC, stock_id) AS place
  FROM open_holdings JOIN current_prices USING (stock_id)
  WHERE price > 0
)
SELECT uid, count(*) AS holdings, sum(exposure) AS gross_value,
  sum(if(quantity < 0, exposure, 0)) AS short_value, arg_min(stock_id, place) AS top_stock_id,
  arg_min(weight, place) AS top_weight, sum(weight * weight) AS concentration
FROM weights
GROUP BY uid
