-- uses: open_holdings, five_minute_closes, five_minute_ratios
WITH valued AS (
  SELECT uid, stock_id, quantity * price AS amount
  FROM open_holdings
  JOIN (SELECT stock_id, arg_max(price, slot) AS price FROM five_minute_closes GROUP BY ALL)
    USING (stock_id)
),
slots AS (SELECT DISTINCT slot FROM five_minute_ratios),
tail AS (
  SELECT uid, -sum(amount * coalesce(ratio - 1, 0)) AS loss
  FROM (SELECT *, unnest((SELECT list(slot) FROM slots)) AS slot FROM valued)
  LEFT JOIN five_minute_ratios USING (stock_id, slot)
  GROUP BY uid, slot
  QUALIFY row_number() OVER (PARTITION BY uid ORDER BY loss DESC)
    <= ceil(count(*) OVER (PARTITION BY uid) / 20)
)
SELECT uid, market_value, (SELECT count(*) FROM slots) AS scenarios, min(loss) AS value_at_risk,
  avg(loss) AS expected_shortfall
FROM (SELECT uid, sum(amount) AS market_value FROM valued GROUP BY uid) LEFT JOIN tail USING (uid)
GROUP BY uid, market_value
