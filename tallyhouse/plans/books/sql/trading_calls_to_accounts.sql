-- uses: call_changes, quote_table
WITH accounts AS (
  WITH cash_log AS (FROM cash_log UNION ALL BY NAME FROM call_changes WHERE log_name = 'cash'),
  position_log AS (
    FROM position_log UNION ALL BY NAME FROM call_changes WHERE log_name = 'positions'
  ),
  quote_log AS (FROM quote_log UNION ALL BY NAME FROM call_changes WHERE log_name = 'quotes'),
  ledger_log AS (FROM ledger_log UNION ALL BY NAME FROM call_changes WHERE log_name = 'ledger')
  FROM (${account_values})
),
trades AS (
  SELECT DISTINCT trade_id, uid, quantity IS NOT NULL AND (
    EXISTS (FROM quote_table q WHERE q.stock_id = t.stock_id AND price IS NOT NULL)
    OR EXISTS (
      FROM quote_calls q
      WHERE q.stock_id = t.stock_id AND price IS NOT NULL AND length(q.stock_id) <= 128
        AND q.ts <= t.ts
    )
  ) AS is_accepted
  FROM trade_calls t
)
SELECT accounts.*, count(*) FILTER (is_accepted) AS accepted_trades,
  count(*) FILTER (NOT is_accepted) AS rejected_trades
FROM accounts LEFT JOIN trades USING (uid)
GROUP BY ALL
