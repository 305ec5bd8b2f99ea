-- uses: cash_records, open_holdings, current_prices, ledger_table
WITH cash AS (SELECT uid, arg_max(cash_value, seq) AS amount FROM cash_records GROUP BY uid),
held AS (
  SELECT uid, sum(quantity * price) AS amount, count(*) - count(price) AS unpriced
  FROM open_holdings LEFT JOIN current_prices USING (stock_id)
  GROUP BY uid
),
paid AS (
  SELECT uid, sum(inout_value) AS amount FROM ledger_table WHERE uid IS NOT NULL GROUP BY uid
)
SELECT uid, coalesce(cash.amount, 0) AS cash_value, coalesce(held.amount, 0) AS position_value,
  cash_value + position_value AS total_value, coalesce(paid.amount, 0) AS net_inflow,
  total_value - net_inflow AS profit_value, coalesce(unpriced, 0) AS unpriced_holdings
FROM cash FULL JOIN held USING (uid) FULL JOIN paid USING (uid)
